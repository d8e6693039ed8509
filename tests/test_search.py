"""The word index of event notes."""

import datetime as dt
import os

from terrapulse.plans import search
from tests.oracle import assert_same_as_sql


def test_matches_scoring_every_note(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same_as_sql(search.run_notes_search(spark, folder), folder, search.NOTES_SEARCH_SQL)


def test_order_case_and_accents_of_words_do_not_matter(spark, scratch_dir):
    # Notes made up for the test.
    notes = ["École fermée, école brûlée", "ecole", "Un village", "", None, "12 villages: école", "un un un"]
    events = spark.createDataFrame([(i, n, dt.datetime(2015, 1, 1)) for i, n in enumerate(notes)], "data_id long, notes string, upload_ts timestamp")
    folder = os.path.join(scratch_dir, "index")
    search.write_word_index(events, folder)

    def found(words, n=10):
        return {r["data_id"]: (r["score"], r["rank"]) for r in search.search_notes(spark, folder, words, n).collect()}

    assert set(found("école")) == {0, 1, 5}
    assert found("ÉCOLE un") == found("un un  ecole!") != found("un")
    assert set(found("un", n=1)) == {6} and found("?") == found("absent") == found("un", n=0) == {}
    assert spark.read.parquet(f"{folder}/totals").first()[:] == (6, 13)


def test_a_search_reads_only_its_words(spark, sf0001, scratch_dir):
    from terrapulse.sources import tables

    folder = os.path.join(scratch_dir, "index")
    search.write_word_index(tables.conflict_events(spark, sf0001), folder)
    plan = search.search_notes(spark, folder, "civilians")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(word,civilians)" in plan and "notes:string" not in plan


def test_tasks_follow_the_size_of_the_notes(spark, sf0001, scratch_dir, monkeypatch):
    from terrapulse.sources import tables

    events = tables.conflict_events(spark, sf0001)
    found = []
    for name, size in (("few", 10**9), ("many", 10_000)):
        monkeypatch.setattr(search, "PART_BYTES", size)
        search.write_word_index(events, os.path.join(scratch_dir, name))
        files = [f for f in os.listdir(os.path.join(scratch_dir, name, "words")) if f.endswith(".parquet")]
        found.append((len(files), sorted(map(tuple, search.search_notes(spark, os.path.join(scratch_dir, name)).collect()))))
    assert found[0][0] <= 8 < found[1][0] and found[0][1] == found[1][1] != []
