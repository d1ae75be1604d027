"""Brute-force Python and NumPy checks for jobs whose results cannot be expressed in SQL.

Each check takes a job's result rows and its input directory. Quality thresholds that only hold
for realistic data are skipped on small tables.
"""

import ast
import math
import unicodedata
import warnings
from collections import defaultdict

import numpy as np
import pytest

from tests.support import (
    compute_checksum,
    reference_hash_vector,
    sort_nulls_first,
    load_merged_vectors,
    rank_records,
    round_to_six_places,
    read_table_rows,
    load_valid_vectors,
)

REALISTIC_RECORDS = 80


def decoded_cells(result, data_dir):
    staged = {
        row["line_key"]: row for row in read_table_rows(data_dir, "staged_articles")
    }
    assert sort_nulls_first(result) == sort_nulls_first(
        (key, row["id"], *_decode_metadata(row["metadata"]))
        for key, row in staged.items()
    )


def streamed_staged_index(result, data_dir):
    latest_records = _get_latest_staged_records(data_dir)
    assert sort_nulls_first(result) == [
        (key, line_key, title, _expected_checksum(title))
        for key, (line_key, title) in latest_records
    ]


def staged_index(result, data_dir):
    assert sort_nulls_first(result) == [
        (key, title, _expected_checksum(title))
        for key, (_, title) in _get_latest_staged_records(data_dir)
    ]


def staged_csv(result, data_dir):
    expected = []
    for position, row in enumerate(
        sorted(read_table_rows(data_dir, "articles"), key=lambda row: row["row_key"])
    ):
        title, subtitle = (
            "nan" if row[name] is None else row[name] for name in ("title", "subtitle")
        )
        expected.append(
            (
                str(position),
                title,
                subtitle,
                f"{{'title': {_to_string_literal(f'{title} {subtitle}')}}}",
            )
        )
    assert sort_nulls_first(result) == sort_nulls_first(expected)


def diversified_matches(result, data_dir):
    records = _load_record_vectors(data_dir)
    expected = []
    for query_id, query in _queries(data_dir).items():
        candidates, selected = dict(rank_records(query, records)[:50]), []
        while candidates and len(selected) < 5:
            redundancy = {
                key: max(
                    (
                        round_to_six_places(records[key] @ records[selected_key])
                        for selected_key in selected
                    ),
                    default=0,
                )
                for key in candidates
            }
            mmr_scores = {
                key: round_to_six_places(score - redundancy[key])
                for key, score in candidates.items()
            }
            selected.append(
                best_key := min(candidates, key=lambda key: (-mmr_scores[key], key))
            )
            expected.append(
                (
                    query_id,
                    len(selected),
                    best_key,
                    candidates.pop(best_key),
                    mmr_scores[best_key],
                )
            )
    assert sort_nulls_first(result) == sort_nulls_first(expected)


def refined_matches(result, data_dir):
    records = _load_record_vectors(data_dir)
    expected = []
    for query_id, query in _queries(data_dir).items():
        initial_ranking = ranking = rank_records(query, records)
        for _ in range(3 if records else 0):
            ranking = rank_records(
                query + np.mean([records[key] for key, _ in ranking[:20]], axis=0),
                records,
            )
        initial_top_k = dict(initial_ranking[:5])
        expected += [
            (query_id, rank, key, score, key not in initial_top_k)
            for rank, (key, score) in enumerate(ranking[:5], 1)
        ]
    assert sort_nulls_first(result) == sort_nulls_first(expected)


def approximate_matches(result, data_dir):
    assert (
        _check_and_compute_recall(
            result, _queries(data_dir), _load_record_vectors(data_dir)
        )
        >= 0.9
    )


def approximate_matches_after_upserts(result, data_dir):
    assert (
        _check_and_compute_recall(
            result, _queries(data_dir), load_merged_vectors(data_dir)
        )
        >= 0.9
    )


def approximate_neighbours(result, data_dir):
    assert (
        _check_and_compute_recall(
            result,
            _load_record_vectors(data_dir),
            _load_record_vectors(data_dir),
            skip_self=True,
        )
        >= 0.85
    )


def compressed_matches(result, data_dir):
    assert (
        _check_and_compute_recall(
            result,
            _queries(data_dir),
            _load_record_vectors(data_dir),
            relative_error=0.01,
        )
        >= 0.95
    )


def shortlisted_matches(result, data_dir):
    assert (
        _check_and_compute_recall(
            result, _queries(data_dir), _load_record_vectors(data_dir)
        )
        >= 0.98
    )


def recall_curve(result, data_dir):
    assert bool(result) == bool(_queries(data_dir))
    if not (result and _load_record_vectors(data_dir)):
        return
    n_probes, recall, scan_fraction, is_default = map(
        list, zip(*sort_nulls_first(result))
    )
    assert n_probes == list(range(1, len(result) + 1))
    assert recall == sorted(recall) and scan_fraction == sorted(scan_fraction)
    assert sum(is_default) <= 1
    if len(result) < 32:
        assert (recall[-1], scan_fraction[-1]) == (1, 1)
    if len(_load_record_vectors(data_dir)) >= REALISTIC_RECORDS:
        assert recall[0] > 2 * scan_fraction[0]
        assert recall[is_default.index(True)] >= 0.9


def quantiles(result, data_dir):
    records = _load_record_vectors(data_dir)
    queries = _queries(data_dir)
    assert sorted(row[0] for row in result) == (sorted(queries) if records else [])
    for query_id, n_records, *estimates, max_score in result:
        scores = sorted(score for _, score in rank_records(queries[query_id], records))
        assert (n_records, max_score) == (len(scores), scores[-1])
        assert [*estimates, max_score] == sorted([*estimates, max_score])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.002) * n_records))
            max_rank = min(n_records, math.ceil((quantile + 0.002) * n_records))
            assert scores[min_rank - 1] <= estimate <= scores[max_rank - 1]


def clusters(result, data_dir):
    vectors = _get_result_vectors(result, data_dir)
    if not result:
        return
    cluster_ids, labels = np.unique([row[1] for row in result], return_inverse=True)
    assert 0 <= cluster_ids.min() and cluster_ids.max() < 32
    centroids = [
        vectors[labels == label].mean(axis=0) for label in range(len(cluster_ids))
    ]
    distances = np.array(
        [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assigned_distances = distances[labels, np.arange(len(labels))]
    assert [row[2] for row in result] == pytest.approx(assigned_distances, abs=1e-6)
    assert (assigned_distances <= distances.min(axis=0)).mean() >= 0.98
    assert (
        assigned_distances.sum() <= 0.75 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def projection_losses(result, data_dir):
    vectors = _get_result_vectors(result, data_dir)
    if not result:
        return
    centred = vectors - vectors.mean(axis=0)
    retained_energy = (
        (centred @ np.linalg.svd(centred, full_matrices=False).Vh[:64].T) ** 2
    ).sum(axis=1)
    assert [row[1] for row in result] == pytest.approx(retained_energy, abs=1e-6)
    assert [row[2] for row in result] == pytest.approx(
        (centred**2).sum(axis=1) - retained_energy, abs=1e-6
    )


def vector_codes(result, data_dir):
    vectors = _get_result_vectors(result, data_dir)
    assert all(
        code == bytes.fromhex(code).hex() and len(code) == 96 for _, code, _ in result
    )
    codes = np.array([list(bytes.fromhex(code)) for _, code, _ in result], int).reshape(
        -1, 48
    )
    assert len(np.unique(np.hstack([vectors, codes]), axis=0)) == len(
        np.unique(vectors, axis=0)
    )
    errors = np.zeros(len(result))
    for subvectors, centroid_ids in zip(np.split(vectors, 48, axis=1), codes.T):
        for centroid_id in np.unique(centroid_ids):
            members = subvectors[centroid_ids == centroid_id]
            errors[centroid_ids == centroid_id] += (
                (members - members.mean(axis=0)) ** 2
            ).sum(axis=1)
    assert [row[2] for row in result] == pytest.approx(errors, abs=1e-6)
    assert errors.sum() <= 0.3 * (vectors**2).sum()


def relevance_predictions(result, data_dir):
    records = _load_record_vectors(data_dir)
    queries = _queries(data_dir)
    relevance_by_pair = {}
    for label in sorted(
        read_table_rows(data_dir, "relevance_labels"), key=lambda row: row["label_id"]
    ):
        if (
            label["query_id"] in queries
            and label["id"] in records
            and label["grade"] in range(4)
        ):
            relevance_by_pair[label["query_id"], label["id"]] = label["grade"] >= 2
    held_out = [
        (*pair, is_relevant)
        for pair, is_relevant in relevance_by_pair.items()
        if pair[0] % 5 == 0
    ]
    assert sort_nulls_first(row[:3] for row in result) == sort_nulls_first(held_out)
    assert all(0 < row[3] < 1 for row in result)
    if len(result) >= 100:
        labels = np.array([row[2] for row in result])
        probabilities = np.array([row[3] for row in result])
        base_rate = np.mean(
            [
                is_relevant
                for pair, is_relevant in relevance_by_pair.items()
                if pair[0] % 5
            ]
        )
        assert _log_loss(labels, probabilities) <= 0.9 * _log_loss(labels, base_rate)
        dot_products = np.array([queries[row[0]] @ records[row[1]] for row in result])
        assert _auc(labels, probabilities) >= _auc(labels, dot_products) - 0.02


def held_out_pairings(result, data_dir):
    articles = read_table_rows(data_dir, "articles")
    keys = sorted(
        a["row_key"]
        for a in articles
        if a["row_key"] % 5 == 0 and None not in (a["title"], a["subtitle"])
    )
    assert sort_nulls_first(row[:2] for row in result) == list(
        zip(keys, keys[1:] + keys[:1])
    )
    assert all(
        abs(score) <= 1.000001 and score == round_to_six_places(score)
        for row in result
        for score in row[2:]
    )
    if len(result) >= 100:
        pairwise_accuracy = np.mean(
            [
                (positive_score > negative_score)
                + (positive_score == negative_score) / 2
                for _, _, positive_score, negative_score in result
            ]
        )
        assert pairwise_accuracy >= (0.75 if len(result) >= 1000 else 0.55)


def _load_record_vectors(data_dir):
    return load_valid_vectors(data_dir, "vector_records", "id")


def _queries(data_dir):
    return load_valid_vectors(data_dir, "vector_queries", "query_id")


def _get_result_vectors(result, data_dir):
    records = _load_record_vectors(data_dir)
    assert sorted(row[0] for row in result) == sorted(records)
    return np.array([records[row[0]] for row in result]).reshape(-1, 384)


def _check_and_compute_recall(
    result, queries, records, skip_self=False, relative_error=0.0
):
    """Validate the count, order and scores of each query's top five matches, and return recall@5."""
    matches_by_query, hits = defaultdict(list), []
    for query_id, rank, key, score in sort_nulls_first(result):
        matches_by_query[query_id].append((key, score))
        assert rank == len(matches_by_query[query_id])
    assert matches_by_query.keys() <= queries.keys()
    for query_id, query in queries.items():
        ground_truth = [
            match
            for match in rank_records(query, records)
            if not (skip_self and match[0] == query_id)
        ]
        matches = matches_by_query[query_id]
        true_scores = dict(ground_truth)
        assert len(dict(matches)) == len(matches) == min(5, len(ground_truth))
        assert matches == sorted(matches, key=lambda match: (-match[1], match[0]))
        for key, score in matches:
            tolerance = (
                relative_error * np.linalg.norm(query) * np.linalg.norm(records[key])
            )
            assert abs(score - true_scores[key]) <= tolerance
            hits.append(true_scores[key] >= ground_truth[len(matches) - 1][1])
    return np.mean(hits) if len(records) >= REALISTIC_RECORDS else 1


def _log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def _auc(labels, scores):
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def _expected_checksum(title):
    return pytest.approx(compute_checksum(reference_hash_vector(title)), abs=1e-9)


def _get_latest_staged_records(data_dir):
    latest_by_id = {}
    for row in sorted(
        read_table_rows(data_dir, "staged_articles"), key=lambda row: row["line_key"]
    ):
        title, reject_reason = _decode_metadata(row["metadata"])
        if row["id"] is not None and reject_reason is None:
            latest_by_id[row["id"]] = row["line_key"], title
    return sorted(latest_by_id.items())


def _decode_metadata(raw_metadata):
    if raw_metadata is None:
        return None, "missing_cell"
    try:
        with warnings.catch_warnings(action="ignore"):
            title = {**ast.literal_eval(raw_metadata)}.get("title")
    except (SyntaxError, ValueError, TypeError):
        return None, "not_literal"
    return (title, None) if isinstance(title, str) else (None, "no_title")


def _to_string_literal(text):
    quote = '"' if "'" in text and '"' not in text else "'"
    escapes = {
        "\\": "\\\\",
        quote: f"\\{quote}",
        "\t": "\\t",
        "\n": "\\n",
        "\r": "\\r",
        " ": " ",
    }

    def escape_character(character):
        code_point = ord(character)
        if character in escapes or unicodedata.category(character)[0] not in "CZ":
            return escapes.get(character, character)
        return (
            f"\\x{code_point:02x}"
            if code_point < 0x100
            else (
                f"\\u{code_point:04x}"
                if code_point < 0x10000
                else f"\\U{code_point:08x}"
            )
        )

    return quote + "".join(map(escape_character, text)) + quote
