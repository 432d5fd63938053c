"""Test the pointer sort and the source audit against pure-Python reference implementations."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playledger.llm import divergence, queries, sql
from playledger.llm.divergence import audit_sources
from playledger.llm.pointer_sort import count_terms_by_group
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_prose,
    table,
    make_long_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, query_duckdb

SCHEMA = "doc_id bigint, text string, lang string, source string"

_PIECES = st.sampled_from([*"aAb é7\x00\n", "😀", "a" * 7, "a" * 8, "ab" * 40])


def terms(text):
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_audit(rows, n_top):
    by_lang = defaultdict(list)
    for _, text, lang, source in rows:
        by_lang[lang or ""].append((source or "", terms(text)))
    for lang, docs in by_lang.items():
        doc_freq = Counter(term for _, doc_terms in docs for term in set(doc_terms))
        vocab, term_freq = [
            term for term, n in doc_freq.items() if n >= 3
        ], defaultdict(Counter)
        for source, doc_terms in docs:
            term_freq[source].update(doc_terms)

        def compute_shares(counts):
            total = sum(counts[term] + 1 for term in vocab)
            return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

        p = {source: compute_shares(counts) for source, counts in term_freq.items()}
        q, divergences = compute_shares(
            sum(term_freq.values(), Counter())
        ), defaultdict(dict)
        for a, b in permutations(p, 2):
            divergences[a, "pair"][b] = sum(
                (p[a][t] - p[b][t]) ** 2 // p[b][t] for t in vocab
            )
        for a in p:
            overrepresented = (t for t in vocab if term_freq[a][t] and p[a][t] > q[t])
            divergences[a, "term"] = {
                t: (p[a][t] - q[t]) ** 2 // q[t] for t in overrepresented
            }
        for (source, part), values in divergences.items():
            ranked = sorted(values, key=lambda item: (-values[item], item.encode()))
            for rank, item in enumerate(
                ranked[:n_top] if part == "term" else ranked, 1
            ):
                yield lang, source, part, item, values[item], rank


@given(st.lists(st.lists(_PIECES, max_size=25).map("".join), min_size=1, max_size=9))
def test_pointer_sort_computes_term_and_document_frequencies(texts):
    groups = np.arange(len(texts)) // 3
    keys_by_doc = [
        [(term.encode(), group) for term in terms(text)]
        for text, group in zip(texts, groups)
    ]
    term_freq = Counter(key for keys in keys_by_doc for key in keys)
    doc_freq = Counter(key for keys in keys_by_doc for key in set(keys))
    sorted_terms, *counts = count_terms_by_group(
        pa.array(["before", *texts, "after"])[1:-1], groups
    )
    expected = [(*key, term_freq[key], doc_freq[key]) for key in sorted(term_freq)]
    assert list(zip(sorted_terms.to_pylist(), *counts)) == expected


def test_query_matches_sql(spark, small):
    assert_rows_equal(
        queries.source_divergences(spark, small),
        query_duckdb(small, sql.SOURCE_DIVERGENCES),
    )


def test_audit_matches_reference_on_edge_cases(spark, dice):
    sources = [None, "", "hot", "hot", "hot", "é", "\uffff", "😀"]
    langs = enumerate(["north", "east"] * 40)
    rows = [
        (n, make_prose(dice, 2, lang), lang, dice.choice(sources)) for n, lang in langs
    ]
    rows += [
        (None, text, dice.choice([None, ""]), dice.choice(sources))
        for text in EDGE_CASE_TEXTS * 3
    ]
    rows += [
        (1, make_long_text(dice), "north", "long"),
        (2, "123", "north", "without terms"),
        *rows[:5],
    ]
    rows += [(3, "x" * 300_000 + suffix, "north", "é") for suffix in ("", "", "", "y")]
    rows += [(4, "once once once", "no kept term", source) for source in ("a", "b")]
    docs = with_conflicting_columns(
        table(spark, rows, SCHEMA), "term", "item", "value", "rank", "p", "size"
    )
    result = audit_sources(docs, n_top_terms=25).collect()
    assert sorted(result) == sorted(reference_audit(rows, n_top=25))
    assert ("no kept term", "a", "pair", "b", 0, 1) in result


def test_empty_table_has_no_findings(spark):
    assert audit_sources(table(spark, [], SCHEMA)).isEmpty()


def test_term_shares_are_exact_for_trillions_of_terms(spark):
    counts = [0, 9_223_372_034, 9_223_372_035, 9_223_372_036, 7 * 10**12]
    total = 3 * 10**13 + 1
    df = spark.createDataFrame([(n, total) for n in counts], "n bigint, size bigint")
    shares = df.select(divergence._term_share(F.col("n"), "size")).collect()
    assert shares == [(1 + 10**9 * (n + 1) // total,) for n in counts]
