"""Regions spelt differently from source to source."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from terrapulse.operators.names import plain_name, similar_names
from terrapulse.plans import atlas
from tests.oracle import assert_same_as_sql


def test_matches_comparing_all_names(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same_as_sql(atlas.run_regional_atlas(spark, folder), folder, atlas.REGIONAL_ATLAS_SQL)


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_equal_comparing_all_pairs(spark):
    letters = ["".join(p) for n in (0, 1, 2, 5) for p in product("ab", repeat=n)]
    words = ["tombouctou", "tombouktou", "tomboctou", "timbuktu", "gao", "gaoo", "segou", "segu", "sego", "nord kivu", "kivu nord", "𝒜bcde", "abcde"]
    known = letters[::3] + words[::2]
    names, offered = (spark.createDataFrame([(c, n) for c in "xy" for n in of], "country string, name string") for of in (letters + words, known))
    found = {r["name"]: r["region"] for r in similar_names(names, offered.where("country = 'x'"), "country", "name", "region").collect()}
    expected = {}
    for name in letters + words:
        near = [(_edits(name, k), k) for k in known if 5 * _edits(name, k) <= max(len(name), len(k))]
        if near:
            expected[name] = min(near)[1]
    assert found == expected and len(set(expected) - set(known)) > 10


def test_names_are_cleaned(spark):
    names = spark.createDataFrame([("..Ségou ",), (" N'Djaména\t",), ("...",), (None,)], "n string")
    assert [r[0] for r in names.coalesce(1).select(plain_name(F.col("n"))).collect()] == ["segou", "n'djamena", "", None]


def test_names_that_fit_no_region_are_set_aside(spark, odd_dir, scratch_dir):
    from terrapulse.sources import tables

    folder = f"{scratch_dir}/atlas"
    survey = tables.survey_values(spark, odd_dir)
    strange = survey.limit(1).withColumns({
        "region_label": F.lit("..Nowhere at all"), "characteristic_category": F.lit("Region"), "country_name": F.lit("Atlantis")
    })
    atlas.write_regional_atlas(
        tables.admin_boundaries(spark, odd_dir), survey.union(strange.select(survey.columns)), tables.conflict_events(spark, odd_dir),
        tables.risk_cells(spark, odd_dir), tables.country_names(spark, odd_dir), folder,
    )
    aside = {tuple(r) for r in spark.read.parquet(f"{folder}/set_aside").collect()}
    assert ("survey", "Atlantis", "..Nowhere at all") in aside
    assert {source for source, *_ in aside} <= {"survey", "events", "risk"}


@pytest.mark.parametrize("text", ["a", "abc", "a" * 40])
def test_a_name_is_similar_to_itself(spark, text):
    one = spark.createDataFrame([("x", text)], "c string, n string")
    assert [r["m"] for r in similar_names(one, one, "c", "n", "m").collect()] == [text]
