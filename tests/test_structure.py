"""Tests for JSON payload schema profiling. The edge-case and malformed payloads are synthetic."""

from tests.helpers import parse_timestamp, make_df, rows
from viewlake.quality import structure
from viewlake.schemas import BRONZE_FILE_SCHEMA, MEDIA
from viewlake.session import materialize

EARLY = parse_timestamp("2025-10-01")
LATE = parse_timestamp("2025-10-02")


def get_structure_rows(spark, *files):
    profile_df = structure.profile_payload_schema(
        {MEDIA: make_df(spark, BRONZE_FILE_SCHEMA, files)}
    )
    return rows(profile_df.drop("feed"))


def test_flattens_levels_in_single_codegen_stage(spark, capsys):
    values_df = spark.range(2).selectExpr(
        "id AS feed",
        "id AS file_path",
        "id AS landed_at",
        "'$' AS path",
        "string(NULL) AS json_type",
        "parse_json(string(id)) AS value",
    )
    structure._flatten_level(structure._flatten_level(values_df)).explain()
    generate_nodes = [
        line for line in capsys.readouterr().out.splitlines() if "Generate" in line
    ]
    assert len(generate_nodes) == 2 and all(
        "*(1) Generate" in line for line in generate_nodes
    )


def test_shallow_payloads_materialize_only_aggregates(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(structure, "materialize", materialize_spy)
    actual = get_structure_rows(
        spark, *((str(n), EARLY, '{"a": [1, 2]}') for n in range(20))
    )
    assert actual[-1] == ("$.a[]", "number", 40, 20, EARLY)
    assert [df.count() for df in materialized_dfs] == [len(actual)]


def test_handles_null_duplicate_and_empty_files(spark):
    assert get_structure_rows(spark) == []
    duplicate_file = ("twice", LATE, '{"": [null, 1e3, "1", {}, []]}')
    other_files = [
        ("none", EARLY, None),
        ("blank", EARLY, ""),
        (None, None, "null"),
        ("b", EARLY, "{}"),
    ]
    assert get_structure_rows(spark, duplicate_file, duplicate_file, *other_files) == [
        ("$", "null", 1, 0, None),
        ("$", "object", 3, 2, EARLY),
        ("$.", "array", 2, 1, LATE),
        *(
            ("$.[]", json_type, 2, 1, LATE)
            for json_type in ("array", "null", "number", "object", "string")
        ),
    ]


def test_counts_file_once_when_path_occurs_at_two_depths(spark):
    dotted_key = ".".join("a" * 13)
    nested_json = '{"a": ' * 12 + "true" + "}" * 12
    actual = get_structure_rows(
        spark, ("deep", EARLY, f'{{"{dotted_key}": false, "a": {nested_json}}}')
    )
    assert actual == [
        *(("$" + ".a" * depth, "object", 1, 1, EARLY) for depth in range(13)),
        (f"$.{dotted_key}", "boolean", 2, 1, EARLY),
    ]
