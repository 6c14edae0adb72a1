"""Check that the source's break calendar propagates to every query that uses breaks."""

import pytest

from shiftledger import PlantTables, Selection
from shiftledger.functions.shifts import (
    DEFAULT_BREAKS,
    Break,
    build_break_calendar,
    merge_daily_breaks,
)
from shiftledger.plans.catalog import QUERIES
from tests.compare import sorted_records
from tests.tables import MONDAY, at, hourly_snapshots, plan, make_run


@pytest.mark.parametrize(
    "name, column, with_break, without_breaks",
    [
        ("job_setup_end", "setup_end", at("09:45"), at("09:15")),
        ("setup_end_all_breaks", "setup_end", at("09:45"), at("09:15")),
        ("job_hour_setup_minutes", "setup_minutes", 45, 15),
        ("shift_totals", "scheduled_setup", 75, 45),
        ("break_compliance", "skipped_breaks", 2, 0),
        ("report_scope", "break1_start", at("08:50"), None),
    ],
)
def test_query_uses_custom_break_calendar(
    spark, make_tables, name, column, with_break, without_breaks
):
    data_dir = make_tables(
        job_plan=[plan(1)],
        job_runs=[make_run(1, at("08:30"), at("11:00"), setup_time=45)],
        line_hours=hourly_snapshots(at("09:00"), 3),
        plant_lines=[{"line": "8", "plant_id": 1, "report_from": MONDAY}],
    )
    for breaks, expected in (
        ([Break.parse("08:50+30")], with_break),
        ([], without_breaks),
    ):
        tables = (
            PlantTables.from_parquet(spark, data_dir)
            .with_breaks(breaks)
            .narrowed(Selection())
        )
        assert expected is None or (expected,) in sorted_records(
            QUERIES[name](spark, tables), column
        )


@pytest.mark.parametrize(
    "breaks, setup_end",
    [
        (["09:10+5", "08:50+15"], "09:20"),
        (["08:50+15", "09:10+5"], "09:30"),
        (["08:20+12", "13:00+30", "09:10+5"], "09:20"),
        (["13:00+30", "08:20+12"], "09:17"),
    ],
)
def test_first_listed_break_starting_during_setup_takes_precedence(
    spark, make_tables, breaks, setup_end
):
    data_dir = make_tables(
        job_plan=[plan(1)],
        job_runs=[make_run(1, at("08:30"), at("11:00"), setup_time=45)],
        line_hours=hourly_snapshots(at("10:00"), 1),
    )
    report_df = QUERIES["hourly_report_on_demand"](
        spark, data_dir, breaks=[*map(Break.parse, breaks)]
    )
    assert sorted_records(report_df, "setup_date") == [(at(setup_end),)]


def test_setup_end_all_breaks_ignores_break_order(spark, make_tables):
    data_dir = make_tables(
        job_runs=[make_run(1, at("08:30"), at("11:00"), setup_time=30)]
    )
    breaks = [Break.parse("09:10+5"), Break.parse("08:50+15")]
    tables = PlantTables.from_parquet(spark, data_dir).with_breaks(breaks)
    assert sorted_records(
        QUERIES["setup_end_all_breaks"](spark, tables), "setup_end"
    ) == [(at("09:20"),)]


PLACEHOLDER_BREAKS = ["1@00:00+0", "2@00:00+0", "3@00:00+0"]


@pytest.mark.parametrize(
    "breaks, start, minutes, by_first_break, by_all_breaks, breaks_met",
    [
        # A zero-length break still matches, so it takes precedence when listed first.
        (["08:40+0", "08:50+15"], "08:30", 45, "09:15", "09:30", 1),
        (["08:50+15", "08:40+0"], "08:30", 45, "09:30", "09:30", 1),
        # Overlapping breaks pause work from 09:00 to 09:25.
        (["09:00+20", "09:10+15"], "08:30", 45, "09:35", "09:40", 2),
        (["09:10+5", "09:00+20"], "08:30", 45, "09:20", "09:35", 2),
        # This break extends past the end of its shift, so the next shift's report ignores it.
        (["07:50+20"], "08:05", 30, "08:35", "08:40", 1),
        (["2@07:50+20"], "08:05", 30, "08:40", "08:40", 1),
        (["23:45+30"], "00:05", 20, "00:25", "00:35", 1),
    ],
)
def test_zero_length_overlapping_and_cross_shift_breaks(
    spark,
    make_tables,
    breaks,
    start,
    minutes,
    by_first_break,
    by_all_breaks,
    breaks_met,
):
    data_dir = make_tables(
        job_runs=[make_run(1, at(start), at(by_all_breaks), setup_time=minutes)]
    )
    tables = PlantTables.from_parquet(spark, data_dir).with_breaks(
        [*map(Break.parse, breaks)]
    )
    assert sorted_records(QUERIES["job_setup_end"](spark, tables), "setup_end") == [
        (at(by_first_break),)
    ]
    all_breaks_df = QUERIES["setup_end_all_breaks"](spark, tables)
    assert sorted_records(all_breaks_df, "setup_end", "breaks_met") == [
        (at(by_all_breaks), breaks_met)
    ]


@pytest.mark.parametrize(
    "name", ["job_setup_end", "setup_end_all_breaks", "break_compliance"]
)
def test_zero_length_placeholder_breaks_do_not_affect_results(spark, messy_dir, name):
    tables = PlantTables.from_parquet(spark, messy_dir)
    padded_tables = tables.with_breaks(
        [*DEFAULT_BREAKS, *map(Break.parse, PLACEHOLDER_BREAKS)]
    )
    assert sorted_records(QUERIES[name](spark, padded_tables)) == sorted_records(
        QUERIES[name](spark, tables)
    )


def test_on_demand_report_defaults_to_source_break_calendar(spark, make_tables):
    data_dir = make_tables(
        job_plan=[plan(1)],
        job_runs=[make_run(1, at("14:20"), at("16:00"), setup_time=20)],
        line_hours=hourly_snapshots(at("15:00"), 1),
    )

    def get_setup_end(source, **options):
        return sorted_records(
            QUERIES["hourly_report_on_demand"](spark, source, **options), "setup_date"
        )

    tables_without_breaks = PlantTables.from_parquet(spark, data_dir).with_breaks([])
    assert get_setup_end(data_dir) == [(at("14:55"),)]
    assert get_setup_end(tables_without_breaks) == [(at("14:40"),)]
    assert get_setup_end(tables_without_breaks, breaks=[Break.parse("14:25+5")]) == [
        (at("14:45"),)
    ]


def test_breaks_are_merged_and_wrap_at_midnight():
    breaks = [
        *map(Break.parse, ["23:59+2", "00:01+1", "01:00+0", "02:00+2", "02:01+2"])
    ]
    assert merge_daily_breaks(breaks) == [
        range(0, 120),
        range(7200, 7380),
        range(86340, 86400),
    ]


@pytest.mark.parametrize("text", ["09:00+-5", "4@09:00+5"])
def test_rejects_break_with_negative_duration_or_unknown_shift(text):
    with pytest.raises(ValueError):
        build_break_calendar([Break.parse(text)])
