"""Tests for record linkage and clustering (against brute force) and integrated table publishing."""

from datetime import date
from difflib import SequenceMatcher
from itertools import pairwise
from random import Random
from string import ascii_lowercase

import pytest

from crewlens.errors import CheckFailed
from crewlens.jobs import integration, quality
from crewlens.operators import linking
from crewlens.operators.components import connected_components
from crewlens.operators.identity import (
    cluster_identities,
    find_duplicate_hires,
    validate_identities,
)
from crewlens.operators.linking import suggest_links
from crewlens.sinks.releases import OutputFolder
from tests.support import assert_rows, table, write_tables

# Fictional people: a nickname that matches, one that does not, and a similarity of exactly 0.6.
BRIDGE = [
    (1, 11, "Katherine Ames", "k@x"),
    (2, 12, "Robert Bell", "k@x"),
    (3, 13, "Maria C", None),
]
ATS = [(11, "kate Ames"), (12, "Bob Bell"), (13, "Marco C")]


def reference_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return [(node, root) for node, root in roots.items() if node != root]


@pytest.mark.parametrize("edges_per_chunk", [2, 1000])
def test_connected_components_match_brute_force(spark, configure, edges_per_chunk):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rng = Random(5)
    chain_edges = pairwise(rng.sample(range(-100, 100), 200))
    random_edges = [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)
    ]
    star_edges = [(2**63 - 1, leaf) for leaf in range(2000, 2050)]
    edges = [*chain_edges, *random_edges, *star_edges, (7000, 7000)]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    assert_rows(
        connected_components(edges_df, edges_per_chunk), reference_components(edges)
    )


def test_transitively_linked_rows_form_one_cluster(spark):
    chained = [(100 - n, n // 2, None, f"{(n + 1) // 2}@x") for n in range(50)]
    bridge = table(spark, "id_bridge", [*chained, (1,), (2,)])
    expected = [(1, 1, 1), (2, 2, 1), *((key, 51, 50) for key in range(51, 101))]
    assert_rows(cluster_identities(bridge), expected)


def test_duplicate_hire_detection_ignores_case_and_middle_names(spark):
    day = date(2025, 3, 1)
    hires = [
        ("Ann Lee", day),
        ("ANN B. lee", day),
        ("Ann Lee", date(2025, 3, 2)),
        ("Al Lee", day),
    ]
    incomplete = [("Bo Ray", None), (" ", day)] * 2
    rows = [
        (key, name, *[None] * 4, hire_date)
        for key, (name, hire_date) in enumerate(hires + incomplete)
    ]
    assert_rows(find_duplicate_hires(table(spark, "ats", rows)), [(0, 0, 2), (1, 0, 2)])


def test_link_suggestions_match_brute_force(spark):
    rng = Random(3)

    def make_names():
        lengths = [rng.randint(1, 9) for _ in range(300)]
        return ["".join(rng.choices("aaeenrlqxéж𠮷", k=length)) for length in lengths]

    employee_names = make_names()
    candidate_names = make_names()
    expected = []
    for employee_id, name in enumerate(employee_names):
        scores = [
            SequenceMatcher(a=name, b=candidate).ratio()
            for candidate in candidate_names
        ]
        if match_count := sum(score >= 0.6 for score in scores):
            expected.append(
                (employee_id, scores.index(max(scores)), max(scores), match_count)
            )
    bridge = table(
        spark,
        "id_bridge",
        [(n, None, f"{name} Lee") for n, name in enumerate(employee_names)],
    )
    ats = table(
        spark, "ats", [(n, f"{name} B. LEE") for n, name in enumerate(candidate_names)]
    )
    assert_rows(suggest_links(bridge, ats, names_per_tile=70), expected)


def test_signature_join_prunes_most_pairs_with_same_surname(spark):
    rng = Random(4)
    names = [
        (
            is_candidate,
            "lee",
            "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 8))),
        )
        for is_candidate in [False, True] * 300
    ]
    names = spark.createDataFrame(names, ["is_candidate", "surname", "given"])
    assert (
        linking._join_on_signatures(linking._with_tiles(names, 1000)).count()
        < 300 * 300 / 3
    )


def test_integration_flags_mismatches_without_dropping_employees(
    spark, tmp_path, output_dir
):
    cases = [
        (n, "k@x", category, days, 1, None, 0)
        for n, category, days in [(1, "Pay", 3), (2, None, 0)]
    ]
    employees = [(1,), (2,), (3,), (4,)]
    data_dir = write_tables(
        tmp_path, hris=employees, id_bridge=BRIDGE, ats=ATS, case_log=cases
    )

    integrated = integration.integrate_and_validate(spark, data_dir, output_dir)

    assert not {"true_name", "candidate_name", "email"} & set(integrated.columns)
    assert_rows(
        integrated.select("employee_id", "match_status", *integrated.columns[-3:]),
        [
            (1, "OK", 1, 2, 1.5),
            (2, "REVIEW", 1, 2, 1.5),
            (3, "OK", 0, 0, 0.0),
            (4, "REVIEW", 0, 0, 0.0),
        ],
    )
    output = OutputFolder(spark, output_dir)
    expected_flagged = [(2, "Robert Bell", "Bob Bell", 4 / 9), (4, None, None, 0.0)]
    assert_rows(output.read(integration.QUALITY_REPORT), expected_flagged)
    assert_rows(output.read("match_summary"), [(4, 2, 2, 1, 0.5)])


def test_integration_fails_on_duplicate_employee(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path, hris=[(1,)], id_bridge=BRIDGE + BRIDGE[:1], ats=ATS
    )
    with pytest.raises(CheckFailed):
        integration.integrate_and_validate(spark, data_dir, output_dir)
    assert not OutputFolder(spark, output_dir).releases


def test_duplicate_id_does_not_mask_missing_id(spark):
    with pytest.raises(CheckFailed):
        integration.validate_employee_ids(
            table(spark, "hris", [(1,), (1,)]), table(spark, "hris", [(1,), (2,)])
        )


def test_audit_trail_is_idempotent_per_run_id(spark, output_dir):
    bridge = table(spark, "id_bridge", BRIDGE)
    ats = table(spark, "ats", ATS)
    for run_id, employees in [
        (1, [(1,), (2,)]),
        (2, [(2,), (4,)]),
        (2, [(2,), (4,)]),
        (1, [(5,)]),
    ]:
        validated = validate_identities(table(spark, "hris", employees), bridge, ats)
        quality.record_validation_run(
            OutputFolder(spark, output_dir), run_id, validated
        )
    audit_trail = OutputFolder(spark, output_dir).read_all(quality.AUDIT_TRAIL)
    assert_rows(audit_trail, [(1, 2, 4 / 9, 1), (2, 2, 4 / 9, 1), (2, 4, 0.0, 2)])


def test_later_run_is_appended_to_audit_trail(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path, hris=[(1,)], hris_updates=[{"employee_id": 2}])
    quality.quality_audit_trail(spark, data_dir, output_dir)
    audit_trail = quality.quality_audit_trail(spark, data_dir, output_dir, run_number=3)
    expected = [(1, 1, 1), (2, 1, 1), (2, 2, 2), (3, 1, 1), (3, 2, 2)]
    assert_rows(audit_trail.drop("name_match_score"), expected)
