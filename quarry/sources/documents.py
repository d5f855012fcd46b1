"""Parse XML and JSON documents stored one per row, with declared schemas.

Documents arrive as text columns (one file per row), so parsing is a per-row expression
(``from_xml`` / ``from_json``) that runs inside whole-stage code generation and scales with the
number of documents, with no single-file reader in the way.

XML notes. The declared root schema lists only ``food``, so the ``daily-values`` block and any
``food`` nested deeper than the root are ignored and only the root's direct ``food`` children are
read, in document order. Every element is declared as an *array* so that a repeated tag keeps
all its values and the first one can be chosen (a plain string field would keep the last).
Attributes read as ``_<name>`` and element text beside attributes as ``_VALUE``.

JSON notes. ``favFoods`` is declared ``ARRAY<STRING>``; a value that is not an array (such as the
text ``"x"``) parses as NULL for that field only, leaving the rest of the record intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import strip_space, text_or_empty

_TEXT = "ARRAY<STRING>"

NUTRITION_DOCUMENT = (
    "food ARRAY<STRUCT<"
    f"name: {_TEXT}, mfr: {_TEXT}, "
    "serving: ARRAY<STRUCT<_VALUE: STRING, _units: STRING>>, "
    "calories: ARRAY<STRUCT<_total: STRING, _fat: STRING>>, "
    f"`total-fat`: {_TEXT}, `saturated-fat`: {_TEXT}, cholesterol: {_TEXT}, sodium: {_TEXT}, "
    f"carb: {_TEXT}, fiber: {_TEXT}, protein: {_TEXT}, "
    f"vitamins: ARRAY<STRUCT<a: {_TEXT}, c: {_TEXT}>>, "
    f"minerals: ARRAY<STRUCT<ca: {_TEXT}, fe: {_TEXT}>>"
    ">>"
)

#: Nutrients that the daily values list, by tag.
DAILY_NUTRIENTS = ("total-fat", "saturated-fat", "cholesterol", "sodium", "carb", "fiber", "protein")
DAILY_VALUES_DOCUMENT = "`daily-values` ARRAY<STRUCT<" + ", ".join(
    f"`{tag}`: ARRAY<STRUCT<_VALUE: STRING, _units: STRING>>" for tag in DAILY_NUTRIENTS) + ">>"

PETS_DOCUMENT = (
    "pets ARRAY<STRUCT<name: STRING, species: STRING, favFoods: ARRAY<STRING>, "
    "birthYear: BIGINT, photo: STRING>>"
)

# output column -> path inside one food element (first of each repeated tag)
NUTRITION_FIELDS = [
    ("name", ("name",)),
    ("mfr", ("mfr",)),
    ("serving", ("serving", "_VALUE")),
    ("serving_units", ("serving", "_units")),
    ("calories_total", ("calories", "_total")),
    ("calories_fat", ("calories", "_fat")),
    ("total_fat", ("total-fat",)),
    ("saturated_fat", ("saturated-fat",)),
    ("cholesterol", ("cholesterol",)),
    ("sodium", ("sodium",)),
    ("carb", ("carb",)),
    ("fiber", ("fiber",)),
    ("protein", ("protein",)),
    ("vitamin_a", ("vitamins", "a")),
    ("vitamin_c", ("vitamins", "c")),
    ("mineral_ca", ("minerals", "ca")),
    ("mineral_fe", ("minerals", "fe")),
]


def _first(c: Column) -> Column:
    return F.get(c, 0)


def _food_value(food: Column, path: tuple[str, ...]) -> Column:
    """Text at ``path`` in a food element, taking the first of every repeated tag."""
    value = _first(food.getField(path[0]))
    if len(path) == 2:
        child = value.getField(path[1])
        value = child if path[1].startswith("_") else _first(child)
    return value


def flatten_foods(docs: DataFrame, xml_col: str = "xml") -> DataFrame:
    """One row per direct ``food`` child of each document: ``doc_id, food_index`` and 17 texts.

    Texts are stripped of surrounding Unicode white space; anything missing is ``""``.
    """
    parsed = docs.select("doc_id", F.from_xml(F.col(xml_col), NUTRITION_DOCUMENT).alias("d"))
    foods = parsed.select("doc_id", F.posexplode("d.food").alias("pos", "food"))
    return foods.select(
        "doc_id",
        (F.col("pos") + 1).cast("int").alias("food_index"),
        *[text_or_empty(_food_value(F.col("food"), path)).alias(name) for name, path in NUTRITION_FIELDS],
    )


def _number(text: Column) -> Column:
    """Plain digits with an optional decimal part as a number; NULL for anything else."""
    bare = strip_space(text)
    return F.when(bare.rlike(r"^[0-9]+(\.[0-9]+)?\z"), bare.cast("double"))


def daily_value_shares(docs: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Per food and nutrient, the food's amount as a percentage of the daily value in the same document.

    Both are joined by document inside one row, so nothing is shuffled. Missing or unreadable numbers and
    daily values of 0 give no row.
    """
    daily = F.from_xml(F.col(xml_col), DAILY_VALUES_DOCUMENT)
    parsed = docs.select("doc_id", F.from_xml(F.col(xml_col), NUTRITION_DOCUMENT).alias("d"), _first(daily["daily-values"]).alias("daily"))
    foods = parsed.select("doc_id", "daily", F.posexplode("d.food").alias("pos", "food"))
    nutrients = F.explode(F.array(*[
        F.struct(F.lit(tag).alias("nutrient"), _number(_food_value(F.col("food"), (tag,))).alias("amount"),
                 _number(_first(F.col("daily").getField(tag)).getField("_VALUE")).alias("daily_value")) for tag in DAILY_NUTRIENTS]))
    return (foods.select("doc_id", (F.col("pos") + 1).cast("int").alias("food_index"),
                         text_or_empty(_food_value(F.col("food"), ("name",))).alias("name"), nutrients.alias("n"))
            .select("doc_id", "food_index", "name", "n.*").where("amount is not null and daily_value > 0")
            .withColumn("percent", 100 * F.col("amount") / F.col("daily_value")))


def flatten_pet_records(docs: DataFrame, json_col: str = "json") -> DataFrame:
    """One row per element of each document's top-level ``pets`` array.

    ``name``, ``species`` and ``photo`` as written (not trimmed); ``birthYear`` as decimal text;
    ``favFoods`` joined with ``;``. Missing values are ``""``; no output value is NULL.
    """
    parsed = docs.select("doc_id", F.from_json(F.col(json_col), PETS_DOCUMENT).alias("d"))
    pets = parsed.select("doc_id", F.posexplode("d.pets").alias("pos", "pet"))
    return pets.select(
        "doc_id",
        (F.col("pos") + 1).cast("int").alias("pet_index"),
        text_or_empty(F.col("pet.name"), strip=False).alias("name"),
        text_or_empty(F.col("pet.species"), strip=False).alias("species"),
        F.coalesce(F.col("pet.birthYear").cast("string"), F.lit("")).alias("birthYear"),
        text_or_empty(F.col("pet.photo"), strip=False).alias("photo"),
        F.coalesce(F.array_join(F.col("pet.favFoods"), ";"), F.lit("")).alias("favFoods"),
    )
