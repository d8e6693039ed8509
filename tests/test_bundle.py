"""The dashboard bundle against each chart's own query on the raw tables."""

from collections import defaultdict

import pytest

from terrapulse.plans import bundle, conflict, series, survey

VIEWS = {
    "fatality_trend": (conflict.run_fatality_trend, ["year", "event_type"]),
    "fatality_distribution": (conflict.run_fatality_distribution, ["event_type"]),
    "vulnerable_regions": (survey.run_vulnerable_regions, ["location", "indicator_id"]),
    "indicator_gauges": (survey.run_indicator_gauges, ["indicator_id", "indicator"]),
    "parity_vs_literacy": (survey.run_parity_vs_literacy, ["country_name", "location"]),
    "out_of_school_by_sex": (series.run_out_of_school_by_sex, ["period"]),
    "primary_completion_by_sex": (series.run_primary_completion_by_sex, ["period"]),
    "secondary_completion_by_sex": (series.run_secondary_completion_by_sex, ["period"]),
    "gender_parity_by_level": (series.run_gender_parity_by_level, ["indicator_label"]),
    "enrolment_funnel": (series.run_enrolment_funnel, ["indicator_label"]),
    "pupil_teacher_ratios": (series.run_pupil_teacher_ratios, ["indicator_label"]),
}
ROUNDED = {"indicator_gauges", "gender_parity_by_level", "enrolment_funnel", "pupil_teacher_ratios"}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_same_answers_as_the_queries(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = defaultdict(dict)
    for r in bundle.run_country_dashboard_bundle(spark, data_dir).collect():
        answers = got[r.view, r.choice]
        assert (r.item, r.sub_item, r.measure) not in answers
        answers[r.item, r.sub_item, r.measure] = r.value
    assert {view for view, _ in got} <= set(VIEWS) and len(got) > 20
    for view, (query, keys) in VIEWS.items():
        for choice in (bundle.ALL_COUNTRIES, "Mali", "Burkina Faso"):
            answer = query(spark, data_dir, country=None if choice == bundle.ALL_COUNTRIES else choice)
            measures = [c for c, kind in answer.dtypes if c not in keys and kind != "string"]
            expected = {}
            for r in answer.collect():
                item, sub_item = [None if r[k] is None else str(r[k]) for k in keys] + [None] * (2 - len(keys))
                expected |= {(item, sub_item, m): r[m] for m in measures}
            # A mean that lies on half a unit rounds by the order in which its values were added.
            off = {"pupil_teacher_ratios": 1}.get(view, 0.011) if view in ROUNDED else 1e-9
            assert got[view, choice] == pytest.approx(expected, abs=off), (view, choice)
