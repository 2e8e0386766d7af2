"""Dictionary search parameters, candidate filters and coverage."""

import random

from campuslens.plans import dictionary
from tests.builders import warehouse

ROWS = [("O1", "T1", "TERM_END_DATE", "end of term", "TABLE"),
        ("O2", "T1", "TERM_END_DATE", None, "TABLE"),
        ("O1", "V1", "TERM_END_DATE", "", "VIEW"),
        ("O1", "T2", "STATUS", "Status", "TABLE"),
        ("O1", "T3", "STATUS", "status ", "TABLE"),
        ("O2", "T3", "STATUS", None, "TABLE"),
        ("O1", "T3", "term_end_date", None, "TABLE")]


def catalog(spark):
    return warehouse(spark, column_catalog=[
        dict(owner=o, table_name=t, column_name=c, comments=m, object_type=k) for o, t, c, m, k in ROWS])


def test_search_by_owner_pattern_and_documentation(spark):
    wh = catalog(spark)
    assert dictionary.dictionary_search(wh).count() == len(ROWS)
    assert dictionary.dictionary_search(wh, owner="O2").count() == 2
    found = dictionary.dictionary_search(wh, pattern="TERM%").collect()
    assert {r.column_name for r in found} == {"TERM_END_DATE"}
    undocumented = dictionary.dictionary_search(wh, pattern="TERM_END%", documented=False).collect()
    assert sorted((r.owner, r.table_name) for r in undocumented) == [("O1", "V1"), ("O2", "T1")]


def test_case_and_trailing_space_make_comments_distinct(spark):
    wh = catalog(spark)
    conflicts = {r.column_name for r in dictionary.dictionary_conflicts(wh).collect()}
    assert conflicts == {"STATUS"}
    fill = sorted((r.table_name, r.comments_stored) for r in dictionary.dictionary_fill_candidates(wh).collect())
    assert fill == [("T1", "end of term"), ("V1", "end of term")]


def test_all_candidates_keep_base_tables_and_apply_filters(spark):
    wh = catalog(spark)
    every = dictionary.dictionary_all_candidates(wh).collect()
    # T1 and T3 are base tables under two owners each, and each name has two catalog rows there: four times.
    assert sorted((r.table_name, r.column_name, r.comments_stored) for r in every) == sorted(4 * [
        ("T1", "TERM_END_DATE", "end of term"), ("T3", "STATUS", "Status"), ("T3", "STATUS", "status ")])
    assert dictionary.dictionary_all_candidates(wh, exclude=["STATUS"]).count() == 4
    assert dictionary.dictionary_all_candidates(wh, pattern="TERM%").count() == 4


def test_coverage_counts_blank_comments_as_missing(spark):
    out = {(r.owner, r.object_type): (r.n_columns, r.n_documented)
           for r in dictionary.dictionary_coverage(catalog(spark)).collect()}
    assert out[("O1", "VIEW")] == (1, 0)
    assert out[("O1", "TABLE")] == (4, 3)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_equal_brute_force(spark):
    draw = random.Random(6)
    names = sorted({"".join(draw.choice("ABc_") for _ in range(draw.randrange(1, 12))) for _ in range(150)} | {"É", "ÉA"})
    rows = [(n, draw.choice([None, "", "one", n, "two"])) for n in names for _ in range(draw.randrange(1, 4))]
    wh = warehouse(spark, column_catalog=[
        dict(owner="O", table_name=f"T{k}", column_name=n, comments=c, object_type="TABLE") for k, (n, c) in enumerate(rows)])
    comments = {n: {c for m, c in rows if m == n and c} for n in names}
    missing = {n: sum(m == n and not c for m, c in rows) for n in names}
    for most in (1, 2, 3):
        expected = {(a, b, edits(a, b), missing[a], *comments[b]) for a in names for b in names
                    if a != b and missing[a] and len(comments[b]) == 1 and edits(a, b) <= most}
        assert {tuple(r) for r in dictionary.dictionary_similar_names(wh, most).collect()} == expected


def test_comments_that_mean_the_same_are_merged(spark):
    comments = {"A": ["End of term", "end  of term ", "End of term", None], "B": ["x", "y"], "C": ["same", "same"], "D": ["b", "B"]}
    wh = warehouse(spark, column_catalog=[
        dict(owner="O", table_name=f"T{k}", column_name=n, comments=c, object_type="VIEW")
        for n, cs in comments.items() for k, c in enumerate(cs)])
    found = {r[0]: tuple(r)[1:] for r in dictionary.dictionary_merge_proposals(wh).collect()}
    assert found == {"A": (2, 1, "End of term", 2), "B": (2, 2, None, 0), "D": (2, 1, "B", 1)}
