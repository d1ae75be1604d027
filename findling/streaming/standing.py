"""Incrementally maintain the top-k matches of standing queries as the index is updated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from findling.defaults import TOP_K
from findling.operators.records import split_by_validity
from findling.operators.search import top_k, with_rank
from findling.runtime import materialize
from findling.sources.index import VectorIndex
from findling.sources.workspace import Workspace
from findling.streaming.batches import start_foreach_batch

_TABLE_NAME = "standing_matches"


def start_standing_queries_stream(
    upserts_df: DataFrame,
    queries_df: DataFrame,
    index: VectorIndex,
    workspace: Workspace,
    k: int = TOP_K,
    reserve: int = 15,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply upserts in ``seq`` order and refresh each valid query's matches after every micro-batch.

    Each query stores ``reserve`` extra matches beyond the top ``k``. When an update lowers a match's
    score, the extra matches are promoted, so a batch normally scores only its own records. The
    full index is searched again only for queries left with fewer than ``k`` matches.
    """
    matches_table = workspace.table(_TABLE_NAME)
    max_matches = k + reserve
    dimension = index.spec().dimension
    if not matches_table.exists():
        matches_table.overwrite(top_k(index.read(), queries_df, max_matches), {"k": k})

    def update_matches(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = split_by_validity(batch_df, dimension)
        workspace.quarantine(_TABLE_NAME).append_batch(rejected_df, batch_id)
        changes_df = materialize(index.winners(valid_df, "seq"))
        index.put(changes_df)
        merged_df = materialize(
            _merge_matches_to_cutoff(
                matches_table.read(),
                changes_df,
                top_k(changes_df, queries_df, max_matches),
                max_matches,
            )
        )
        underfilled_queries_df = queries_df.join(
            merged_df.filter(col("rank") == k), "query_id", "left_anti"
        )
        recomputed_df = top_k(index.read(), underfilled_queries_df, max_matches)
        matches_table.overwrite(
            merged_df.join(underfilled_queries_df, "query_id", "left_anti").unionByName(
                recomputed_df
            ),
            {"k": k},
        )

    return start_foreach_batch(
        upserts_df, workspace, _TABLE_NAME, update_matches, trigger_interval
    )


def read_current_matches(workspace: Workspace) -> DataFrame:
    """Read each standing query's top-k matches, as of the last completed micro-batch."""
    matches_table = workspace.table(_TABLE_NAME)
    snapshot = matches_table.snapshot()
    return matches_table.read(snapshot.version).filter(
        col("rank") <= snapshot.properties["k"]
    )


def _merge_matches_to_cutoff(
    matches_df: DataFrame,
    changes_df: DataFrame,
    candidates_df: DataFrame,
    max_matches: int,
) -> DataFrame:
    """Merge candidates with the unchanged matches and rerank, cutting off at each query's previous last match.

    Candidates below the cutoff are dropped because a record outside the stored matches could outrank them.
    """
    cutoffs_df = matches_df.groupBy("query_id").agg(
        expr("max_by(struct(score, id), rank) AS last")
    )
    eligible_df = candidates_df.join(cutoffs_df, "query_id").filter(
        "score > last.score OR (score = last.score AND id <= last.id)"
    )
    unchanged_df = matches_df.join(changes_df.select("id"), "id", "left_anti")
    return with_rank(
        eligible_df.drop("last").unionByName(unchanged_df),
        "query_id",
        limit=max_matches,
    )
