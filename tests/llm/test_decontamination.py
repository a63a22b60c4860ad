import random
import re

import pytest

from dealcast.llm import decontamination, queries, queries_sql
from dealcast.llm.decontamination import drop_contaminated, find_contamination
from dealcast.runtime import create_local_df
from tests.comparing import assert_matches_sql, assert_rows, connect_duckdb
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_TEXT = generate_text(1, 25)


def make_benchmark(spark, items):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        size = min(len(words), 10)
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + size]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids.update(
                        str(match_id) for match_id in item_ids if match_id is not None
                    )
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize("filter_cells", [decontamination.MAX_FILTER_CELLS, 1])
def test_find_contamination_matches_brute_force(spark, monkeypatch, filter_cells):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(2)
    words = BENCHMARK_TEXT.split()

    def generate_repetitive_text(num_words):
        """Generate text from a two-word vocabulary so that n-grams often overlap and tie."""
        return " ".join(rng.choices(["x", "Y"], k=num_words))

    items = [
        (9, BENCHMARK_TEXT),
        (10, BENCHMARK_TEXT),
        (10, "Short one!"),
        (11, None),
        (12, "?"),
        (None, "lone"),
    ]
    items += [(20 + n, generate_repetitive_text(rng.randint(7, 16))) for n in range(12)]
    items += [
        (40, "la " * 12),
        (41, generate_text(905, 12)),
        (42, generate_text(904, 30_000)[-200:]),
    ]
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {' '.join(words[n : n + 10])} {generate_text(-n, 9)}",
        )
        for n in range(16)
    ]
    rows += [(50, " ".join(words[3:12])), (51, ",\n".join(words).replace("ta", "TA"))]
    rows += [(52, "a SHORT-one, lone short ones"), (53, "la " * 40), (54, "la " * 9)]
    rows += [
        *((100 + n, generate_repetitive_text(60)) for n in range(40)),
        *make_edge_case_rows(),
    ]
    result_df = find_contamination(documents(spark, rows), make_benchmark(spark, items))
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force_contamination(rows, items),
    )


def test_drops_only_contaminated_rows_with_duplicate_ids(spark):
    docs_df = documents(
        spark,
        [
            (1, f"see {BENCHMARK_TEXT}"),
            (1, "clean"),
            (None, BENCHMARK_TEXT),
            *make_edge_case_rows(),
        ],
    )
    clean_df = drop_contaminated(docs_df, make_benchmark(spark, [(1, BENCHMARK_TEXT)]))
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df.select("doc_id", "text"), [(1, "clean"), *make_edge_case_rows()]
    )


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, BENCHMARK_TEXT)])
    benchmark_df = make_benchmark(spark, [(1, BENCHMARK_TEXT)])
    result_df = find_contamination(docs_df, benchmark_df.limit(0))
    assert_rows(
        result_df.select("n_words", "n_hit", "spans", "item_ids"), [(25, 0, [], [])]
    )
    assert_rows(drop_contaminated(docs_df.limit(0), benchmark_df), [])


def test_query_matches_reference_sql(spark, small_data):
    result_df = queries.decontamination(spark, small_data)
    assert_matches_sql(
        result_df, connect_duckdb(small_data), queries_sql.BENCHMARK_OVERLAP
    )
    assert not result_df.filter("contaminated").isEmpty()
