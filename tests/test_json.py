"""Tests for the JSON expressions, using Python's parser as the reference. All malformed input is synthetic."""

import json as python_json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, struct, when

from lauter.functions import json
from lauter.operators.fields import infer_types, parse_lines_permissive
from lauter.queries.formats import jsonl_export
from lauter.schema import literal_table
from tests.helpers import to_multiset, run_sql
from tests.odd_tables import BROKEN_BODIES, BROKEN_LINES

scalars = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
)
words = st.text('ab"\\[]{},: \n🍺', max_size=6)
values = st.recursive(
    scalars | words,
    lambda inner: st.lists(inner) | st.dictionaries(words, inner),
    max_leaves=8,
)


@st.composite
def documents(draw) -> str:
    """Generate valid JSON, then overwrite a short substring about half of the time."""
    text = python_json.dumps(draw(values), indent=draw(st.sampled_from([None, 1])))
    if draw(st.booleans()):
        start = draw(st.integers(0, len(text)))
        text = (
            text[:start]
            + draw(st.text("\"'[]{},:0.e \t", max_size=2))
            + text[start + draw(st.integers(0, 2)) :]
        )
    return text


def evaluate(spark, expression, *texts) -> list:
    df = literal_table(spark, "text string", [(text,) for text in texts])
    return [row[0] for row in df.select(expression).collect()]


def parse_json_or_none(text: str) -> object:
    try:
        return python_json.loads(text)
    except ValueError:
        return None


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(documents(), min_size=20, max_size=40))
def test_validation_and_array_splitting_match_python_parser(spark, texts):
    length_col = json.array_length(col("text"))
    elements_col = when(length_col >= 0, json.array_elements(col("text"), length_col))
    result_col = struct(json.is_object(col("text")), length_col, elements_col)
    for text, (is_object, size, elements) in zip(
        texts, evaluate(spark, result_col, *texts)
    ):
        expected = parse_json_or_none(text)
        assert is_object == isinstance(expected, dict)
        assert size == (len(expected) if isinstance(expected, list) else None)
        assert (
            size is None
            or [python_json.loads(element) for element in elements] == expected
        )


def test_rejects_malformed_json(spark):
    lines = [
        *BROKEN_LINES,
        None,
        "null",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": 1},null] {',
    ]
    bodies = [
        *BROKEN_BODIES,
        None,
        "",
        "[1,]",
        "[NaN]",
        '[1],"a":[2]',
        "[1]]",
        '[1],["x"]] [',
    ]
    assert not any(evaluate(spark, json.is_object(col("text")), *lines))
    assert set(evaluate(spark, json.array_length(col("text")), *bodies)) == {None}


def test_array_elements_preserves_raw_text(spark):
    elements = [
        '{"a": 1.10, "b":[ "]" ,{}]}',
        '"{\\"a\\": 1}"',
        "-0",
        "1E+3",
        "null",
        '"\\u00e9"',
    ]
    body = " [ " + " ,\n".join(elements) + "]"
    assert evaluate(spark, json.array_elements(col("text"), lit(6)), body) == [elements]


def test_array_elements_handles_deeply_nested_and_large_arrays(spark):
    nested_array = python_json.loads("[" * 60 + "]" * 60)
    arrays = [
        [{"a": 1}, {"b": nested_array}, {"c": 2}],
        [{"notes": '\\"x' * 300_000}],
        [{"n": [0]}] * 50_000,
    ]
    length_col = json.array_length(col("text"))
    actual = evaluate(
        spark,
        json.array_elements(col("text"), length_col),
        *map(python_json.dumps, arrays),
    )
    assert [list(map(python_json.loads, elements)) for elements in actual] == arrays


def test_array_elements_preserves_raw_text_with_deeply_nested_record(spark):
    nested_record = (
        '{"id": 1e3, "a": ' + '[ {"],": ' * 60 + "0.50" + "}, 1.0 ]" * 60 + "}"
    )
    elements = ['{"id": 1.10}', nested_record, '"\\u00e9,]"', "-0", "[ ]"]
    body = " [\t" + " ,\n".join(elements) + " ] "
    assert evaluate(spark, json.array_elements(col("text"), lit(5)), body) == [elements]


def test_decode_preserves_numeric_literal_under_escaped_key(spark):
    assert evaluate(
        spark, json.decode(col("text"), "zip string"), '{"\\u007Ai\\u0070": 1.10}'
    ) == [("1.10",)]


def test_permissive_parsing_supports_many_declared_fields(spark, table):
    rules_df = spark.range(10_001).select(concat(lit("f"), "id").alias("field_name"))
    parsed_df = parse_lines_permissive(
        table("raw_line string", [('{"f10000": 1, "g": 2}',)]), "g int", rules_df
    )
    assert parsed_df.collect() == [(2, "g", None)]


def test_decode_preserves_numeric_literals_in_string_fields(spark):
    numbers = [
        "1.10",
        "-0",
        "0",
        "-0.0",
        "1e3",
        "2E-9",
        "1e999",
        "-1e999",
        "0.12345678901234567890123",
        "9" * 50,
    ]
    records = [
        f'{{"notes": "\\"id\\": 1.0", "id" : {number}, "hours": {{"opens":{number}}}}}'
        for number in numbers
    ]
    schema = "id string, hours struct<opens:string>, notes string"
    decoded = evaluate(spark, json.decode(col("text"), schema), *records)
    assert [(row.id, row.hours.opens, row.notes) for row in decoded] == [
        (n, n, '"id": 1.0') for n in numbers
    ]


def test_decode_preserves_single_numeric_literal_among_non_numeric_fields(spark):
    records = [
        '{"id": "a", "hours": {"opens": 9.50}}',
        '{"id": 1e1, "hours": null}',
        '{"id": "1.10"}',
        "7",
    ]
    decoded = evaluate(
        spark,
        json.decode(col("text"), "id string, hours struct<opens:string>"),
        *records,
    )
    assert decoded == [("a", ("9.50",)), ("1e1", None), ("1.10", None), (None, None)]


def test_decode_nulls_only_fields_with_type_mismatch(spark):
    record = (
        '{"n": {"id": "inner"}, "flag": "true", "tags": 7, "x": "NaN", "id": "kept"}'
    )
    decoded_col = json.decode(
        col("text"), "n bigint, flag boolean, tags array<string>, x double, id string"
    )
    assert evaluate(spark, decoded_col, record) == [(None, None, None, None, "kept")]


def test_infers_types_from_literal_syntax(table):
    lines = [
        '{"whole": 1, "big": 1, "point": 1, "huge": 1e999, "twice": "a", "twice": true, "quoted": "1", "": {}}'
    ]
    lines += [
        '{"whole": -9223372036854775808, "big": '
        + "9" * 60
        + ', "point": 2.0, "Whole": [], "quoted": "true"}'
    ]
    assert to_multiset(
        infer_types(table("raw_line string", [(line,) for line in lines]))
    ) == to_multiset(
        [
            ("whole", "bigint", 2),
            ("Whole", "array", 1),
            ("big", "decimal", 2),
            ("point", "double", 2),
            ("huge", "double", 1),
            ("twice", "boolean", 1),
            ("quoted", "string", 2),
            ("", "struct", 1),
        ]
    )


def test_jsonl_export_round_trips(on_all_tables):
    def check(spark, data_dir):
        exported = jsonl_export(spark, data_dir).collect()
        columns, rows = run_sql(
            data_dir,
            "SELECT * REPLACE (CAST(written_on AS VARCHAR) AS written_on) FROM breweries",
        )
        records = [python_json.loads(row.json_line) for row in exported]
        for record in records:
            # JSON has no NaN or infinity, so those values are serialized as strings.
            record["latitude"] = record["latitude"] and float(record["latitude"])
        assert to_multiset(
            [record[name] for name in columns] for record in records
        ) == to_multiset(rows)
        assert not any(
            "\n" in row.json_line or "\r" in row.json_line for row in exported
        )
        expected_sql = "SELECT ingest_seq, 16, id, name, country, latitude, notes, len(tags) FROM breweries"
        assert to_multiset((row[0], *row[2:]) for row in exported) == to_multiset(
            run_sql(data_dir, expected_sql)[1]
        )

    on_all_tables(check)
