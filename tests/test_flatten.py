"""Flattening checked against straightforward standard-library versions of the same rules."""

from __future__ import annotations

import csv
import glob
import io
import json
import re
import xml.etree.ElementTree as ET

import pytest

from quarry.plans import flatten
from quarry.sources.documents import NUTRITION_FIELDS
from tests.conftest import assert_same_rows

# Unicode White_Space, the characters the jobs strip from XML values
_WS = "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def _strip(text):
    return re.sub(f"^{_WS}+|{_WS}+$", "", text or "")


def brute_foods(doc_id, text):
    try:
        root = ET.fromstring(text.encode("utf-8"))
    except ET.ParseError:
        return []
    rows = []
    for i, food in enumerate(root.findall("food"), start=1):
        values = []
        for _, path in NUTRITION_FIELDS:
            node = food.find(path[0])
            if node is None:
                values.append("")
            elif len(path) == 1:
                values.append(_strip(node.text))
            elif path[1].startswith("_"):
                attr = path[1][1:]
                values.append(_strip(node.text) if attr == "VALUE" else _strip(node.get(attr)))
            else:
                child = node.find(path[1])
                values.append("" if child is None else _strip(child.text))
        rows.append((doc_id, i, *values))
    return rows


def _json_text(v):
    if v is None:
        return ""
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def brute_pets(doc_id, text):
    try:
        obj = json.loads(text)
    except ValueError:
        return []
    pets = obj.get("pets") if isinstance(obj, dict) else None
    if not isinstance(pets, list):
        return []
    rows = []
    for i, pet in enumerate(pets, start=1):
        pet = pet if isinstance(pet, dict) else {}
        year = pet.get("birthYear")
        foods = pet.get("favFoods")
        joined = ";".join(_json_text(f) for f in foods if f is not None) if isinstance(foods, list) else ""
        rows.append((doc_id, i, _json_text(pet.get("name")), _json_text(pet.get("species")),
                     str(year) if isinstance(year, int) and not isinstance(year, bool) else "",
                     _json_text(pet.get("photo")), joined))
    return rows


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_flatten_nutrition_matches_brute_force(spark, request, scratch, where):
    source = request.getfixturevalue(where)
    got = flatten.flatten_nutrition(spark, source, str(scratch / f"nutrition_{where}"))
    assert got.columns[:2] == ["doc_id", "food_index"] and len(got.columns) == 19
    docs = spark.read.parquet(f"{source}/nutrition_xml.parquet").collect()
    expected = [row for d in docs for row in brute_foods(d.doc_id, d.xml)]
    assert_same_rows([tuple(r) for r in got.collect()], expected, got.columns)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_flatten_pets_matches_brute_force(spark, request, scratch, where):
    source = request.getfixturevalue(where)
    got = flatten.flatten_pets(spark, source, str(scratch / f"pets_{where}"))
    assert got.columns == ["doc_id", "pet_index", "name", "species", "birthYear", "photo", "favFoods"]
    docs = spark.read.parquet(f"{source}/pets_json.parquet").collect()
    expected = [row for d in docs for row in brute_pets(d.doc_id, d.json)]
    assert_same_rows([tuple(r) for r in got.collect()], expected, got.columns)


def test_nutrition_edge_cases(spark, scratch):
    # made-up document: padded text and attribute, repeated name, a nested food, entities, no vitamins
    xml = """<?xml version="1.0" encoding="UTF-8"?>
<nutrition>
  <daily-values><total-fat units="g">65</total-fat></daily-values>
  <food>
    <name> Oat &amp; "Honey", mix </name>
    <name>Second label</name>
    <serving units=" cup">1.50</serving>
    <calories total="110"/>
  </food>
  <group><food><name>deep</name></food></group>
</nutrition>"""
    path = str(scratch / "nutrition_edges")
    spark.createDataFrame([(7, "f.xml", xml)], "doc_id long, file_name string, xml string") \
        .write.mode("overwrite").parquet(f"{path}/nutrition_xml.parquet")
    out = str(scratch / "nutrition_edges_out")
    rows = flatten.flatten_nutrition(spark, path, out).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.doc_id, r.food_index, r.name, r.serving, r.serving_units, r.calories_total, r.calories_fat,
            r.vitamin_a) == (7, 1, 'Oat & "Honey", mix', "1.50", "cup", "110", "", "")
    text = "".join(open(f, encoding="utf-8", newline="").read() for f in sorted(glob.glob(f"{out}/csv/part-*.csv")))
    lines = text.split("\r\n")
    assert lines[0].startswith("doc_id,food_index,name,mfr,serving")
    assert lines[1].startswith('7,1,"Oat & ""Honey"", mix",,1.50,cup,110,,')  # minimal quoting, empty as nothing


def test_pets_edge_cases(spark, scratch):
    # made-up pet documents covering absent, null, empty and non-array favFoods and a missing pets key
    docs = [
        (1, "a.json", json.dumps({"pets": [
            {"name": " Rex ", "species": "Dog", "favFoods": "x", "birthYear": 2010, "photo": "<img src=\"p\"/>"},
            {"name": "Tom", "favFoods": ["fish", "milk, warm"]},
            {"name": "Nil", "favFoods": None},
            {"name": "Empty", "favFoods": []},
        ]})),
        (2, "b.json", json.dumps({"owner": "nobody"})),
        (3, "c.json", json.dumps({"pets": []})),
    ]
    path = str(scratch / "pets_edges")
    spark.createDataFrame(docs, "doc_id long, file_name string, json string") \
        .write.mode("overwrite").parquet(f"{path}/pets_json.parquet")
    out = str(scratch / "pets_edges_out")
    got = [tuple(r) for r in flatten.flatten_pets(spark, path, out).orderBy("pet_index").collect()]
    assert got == [
        (1, 1, " Rex ", "Dog", "2010", '<img src="p"/>', ""),
        (1, 2, "Tom", "", "", "", "fish;milk, warm"),
        (1, 3, "Nil", "", "", "", ""),
        (1, 4, "Empty", "", "", "", ""),
    ]
    text = "".join(open(f, encoding="utf-8", newline="").read() for f in sorted(glob.glob(f"{out}/csv/part-*.csv")))
    parsed = list(csv.reader(io.StringIO(text)))
    assert parsed[0] == ["doc_id", "pet_index", "name", "species", "birthYear", "photo", "favFoods"]
    assert [" Rex ", '<img src="p"/>'] == [parsed[1][2], parsed[1][5]]
    assert '"fish;milk, warm"' in text
