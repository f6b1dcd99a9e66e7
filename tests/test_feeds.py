"""Feed readers against plain-Python parsers over every stored line."""

from __future__ import annotations

import csv
import json
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from playlake.schema import RAW_PLAY_FIELDS
from playlake.sources.feeds import parse_csv_lines, parse_json_messages, parse_xml_lines
from playlake.sources.tables import read_table
from tests.conftest import as_bag, data_dir


def csv_expected(rows):
    out = []
    for file_name, line_no, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        if line_no == 1 or text == "":
            continue
        fields = next(csv.reader([text]))
        fields = (fields + [None] * 10)[:10]
        out.append((file_name, line_no, *[f if f != "" else None for f in fields]))
    return out


def xml_expected(rows):
    out = []
    for file_name, line_no, line in rows:
        try:
            root = ET.fromstring(line)
        except ET.ParseError:
            out.append((file_name, line_no, *[None] * 10))
            continue
        values = {}
        for child in root:
            values[child.tag] = (child.text or "").strip()
        out.append((file_name, line_no, *[values.get(f) for f in RAW_PLAY_FIELDS]))
    return out


def json_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def json_expected(rows):
    out = []
    for part, offset, value in rows:
        if value is None:
            continue
        try:
            doc = json.loads(value)
        except ValueError:
            continue
        if isinstance(doc, dict):
            items = [doc]
        elif isinstance(doc, list) and all(e is None or isinstance(e, dict) for e in doc):
            items = doc
        else:
            continue
        for i, e in enumerate(items):
            if e is None:
                continue
            out.append((part, offset, i, *[json_text(e.get(f)) for f in RAW_PLAY_FIELDS]))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_lines_match_python_csv(spark, folder):
    path = data_dir(folder)
    rows = pq.read_table(f"{path}/feed_csv.parquet").to_pylist()
    expected = csv_expected([(r["file_name"], r["line_no"], r["line"]) for r in rows])
    got = parse_csv_lines(read_table(spark, path, "feed_csv")).collect()
    assert as_bag(got) == as_bag(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_xml_lines_match_element_tree(spark, folder):
    path = data_dir(folder)
    rows = pq.read_table(f"{path}/feed_xml.parquet").to_pylist()
    expected = xml_expected([(r["file_name"], r["line_no"], r["line"]) for r in rows])
    got = parse_xml_lines(read_table(spark, path, "feed_xml")).collect()
    assert as_bag(got) == as_bag(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_messages_match_python_json(spark, folder):
    path = data_dir(folder)
    rows = pq.read_table(f"{path}/stream_messages.parquet").to_pylist()
    expected = json_expected([(r["topic_partition"], r["msg_offset"], r["value"]) for r in rows])
    got = parse_json_messages(read_table(spark, path, "stream_messages")).collect()
    assert as_bag(got) == as_bag(expected)


def test_malformed_inputs(spark):
    # Made-up lines covering each malformed form.
    csv_rows = [("f", 1, "header"), ("f", 2, 'true,"1,5",,x\r'), ("f", 3, ""), ("f", 4, "\r"), ("f", 5, 'a,"b""c"')]
    df = spark.createDataFrame(csv_rows, "file_name string, line_no int, line string")
    got = parse_csv_lines(df).collect()
    assert as_bag(got) == as_bag(csv_expected(csv_rows))
    xml_rows = [("g", 1, '<?xml version="1.0"?>'), ("g", 2, "<play><liked>t"), ("g", 3, ""),
                ("g", 4, "<row><geo_cd> A &amp; B </geo_cd><user_id/><user_id>7</user_id></row>")]
    got = parse_xml_lines(spark.createDataFrame(xml_rows, "file_name string, line_no int, line string")).collect()
    assert as_bag(got) == as_bag(xml_expected(xml_rows))
    msgs = [(0, 1, None), (0, 2, ""), (0, 3, "null"), (0, 4, "5"), (0, 5, "{bad"), (0, 6, "[]"),
            (0, 7, '[{"liked":true},null,{"user_id":12}]'), (0, 8, '[{"liked":1},3]'), (0, 9, '{"User_id":"1"}')]
    df = spark.createDataFrame(msgs, "topic_partition int, msg_offset bigint, value string")
    got = parse_json_messages(df).collect()
    assert as_bag(got) == as_bag(json_expected(msgs))


@pytest.mark.parametrize(
    "value, events",
    [
        ('{"user_id": 1}', 1),
        ('[{"user_id": 1}, {"user_id": 2}]', 2),
        # Made up for the test: text that a lenient parser accepts.
        ('{"user_id": 1} tail', 0),
        ('{"user_id": 1} {"user_id": 2}', 0),
        ('{"user_id": 1}}', 0),
        ('{"user_id": 1}]', 0),
        ("{'user_id': 1}", 0),
        ('{"user_id": NaN}', 0),
    ],
)
def test_only_whole_json_values_give_events(spark, value, events):
    messages = spark.createDataFrame([(0, 0, value)], "topic_partition int, msg_offset long, value string")
    assert parse_json_messages(messages).count() == events


@pytest.mark.parametrize(
    "line, user",
    [
        ("<play><user_id>7</user_id></play>", "7"),
        # Made up for the test: lines that are not one well-formed record.
        ("<play><user_id>7</user_id></play><play><user_id>8</user_id></play>", None),
        ("<play><user_id>7</user_id></play> tail", None),
        ("<play><user_id>7</user_id><geo_cd>a & b</geo_cd></play>", None),
        ("<play><User_Id>7</User_Id></play>", None),
    ],
)
def test_only_well_formed_xml_records_give_values(spark, line, user):
    lines = spark.createDataFrame([("f", 1, line)], "file_name string, line_no int, line string")
    assert parse_xml_lines(lines).first()["user_id"] == user


def test_xml_lines_that_look_like_others(spark):
    # Made-up records.
    lines = {
        "<r><user_id>5</user_id><User_Id>9</User_Id></r>": "5",
        "<r><User_Id>9</User_Id></r>": None,
        "<R><user_id>5</user_id></R>": "5",
        "<r><r>x</r><user_id>5</user_id></r>": "5",
        "<r><!-- </r> --><user_id>5</user_id></r>": "5",
        "<r><user_id>5</user_id></r><r><user_id>6</user_id></r>": None,
        "<r><user_id>5</user_id></r ><s/>": None,
        "<r a='>'><user_id>5</user_id></r >": "5",
        "<r><user_id>5</user_id></r> tail": None,
        "  <r><user_id> 5 </user_id></r>\r": "5",
        "<r/>": None,
        "<r><user_id>5</user_id>": None,
        "<?xml version='1.0'?>": None,
        "": None,
    }
    rows = spark.createDataFrame([("f", k, x) for k, x in enumerate(lines)], "file_name string, line_no int, line string")
    found = {r.line_no: r.user_id for r in parse_xml_lines(rows).collect()}
    assert dict(zip(lines, (found[k] for k in range(len(lines))))) == lines


def test_json_numbers_keep_their_text(spark):
    # Made-up messages.
    values = {
        '{"minutes_played": 12.70, "user_id": 5}': ["12.70"],
        '[{"minutes_played":1e3},{"minutes_played": -0.0 }]': ["1e3", "-0.0"],
        r'{"geo_cd": "a\": 1.50, b", "minutes_played": 2.50}': ["2.50"],
        '{"minutes_played": 12.}': [],
        '{"minutes_played": 1.50}}': [],
        '{"minutes_played": 1.50} {"minutes_played": 1}': [],
        '[{"minutes_played": "7}]"}]': ["7}]"],
        "[12.50]": [],
        "12.50": [],
        ' {"minutes_played": true}\n': ["true"],
    }
    rows = spark.createDataFrame([(0, k, v) for k, v in enumerate(values)], "topic_partition int, msg_offset long, value string")
    found = {}
    for r in parse_json_messages(rows).orderBy("msg_offset", "element_no").collect():
        found.setdefault(r.msg_offset, []).append(r.minutes_played)
    assert dict(zip(values, (found.get(k, []) for k in range(len(values))))) == values
    kept = parse_json_messages(rows.where("msg_offset = 2")).first()
    assert kept.geo_cd == 'a": 1.50, b'
