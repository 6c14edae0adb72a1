"""Test one hand-computed shift end to end, from the raw tables to the rendered report message."""

import re
from html.parser import HTMLParser

import pytest

from shiftledger.functions.text import EVENT_BASE_URL
from shiftledger.plans import hours, reports
from tests.compare import sorted_records
from tests.tables import (
    MONDAY,
    at,
    make_log_entry,
    make_label,
    plan,
    make_run,
    snapshot,
    write_tables,
)

AS_OF = at("18:00")

COUNTERS = {
    "cnt": [4800, 5100, 3000, 5400, 2400, 7200, 2700, 0],
    "time_stp": [300, 150, 240, 0, 120, 360, 2460, 3600],
    "time_setup": [900, 600, 720, 0, 600, 300, 0, 0],
    "time_break": [0, 0, 600, 0, 1200, 0, 0, 0],
    "time_runout": [0, 120, 0, 0, 180, 0, 60, 0],
}

EXPECTED_GRID = [
    ("Scheduled Bottles", 5400, 5865, 2700, 5400, 2200, 8250, 1000, 0, 30815),
    ("Warehouse Bottles", 4680, 5040, 0, 5400, 0, 7200, 2640, 0, 24960),
    ("Scheduled Setup Time", 15, 10, 20, 0, 20, 5, 0, 0, 70),
    ("Setup Recorded", 15, 10, 12, 0, 10, 5, 0, 0, 52),
    ("Break Recorded", 0, 0, 10, 0, 20, 0, 0, 0, 30),
    ("Stopped Recorded", 5, 3, 4, 0, 2, 6, 41, 60, 121),
    ("Running Recorded", 40, 48, 34, 60, 28, 49, 19, 0, 278),
    ("Total Time", 60, 60, 60, 60, 60, 60, 60, 60, 480),
    ("Runout", 0, 2, 0, 0, 3, 0, 1, 0, 6),
    ("Off Time", 0, 0, 0, 0, 0, 0, 40, 60, 100),
    ("Avg Scheduled BPM", 120, 115, 90, 90, 110, 150, 50, 0, None),
]

# Synthetic log comment with markup, to verify that HTML is escaped in the rendered report.
COMMENT = f'<script>"a" & b</script> see {EVENT_BASE_URL}0042.'


@pytest.fixture(scope="module")
def shift_dir(tmp_path_factory):
    labels = {
        "07:45": 600,
        "08:00": 2400,
        "08:59:59": 2280,
        "09:30": 5040,
        "11:10": 5400,
    }
    labels.update({"13:20": 7200, "14:10": 2640, "16:00": 999})
    return write_tables(
        tmp_path_factory.mktemp("shift"),
        job_runs=[
            make_run(101, at("07:30"), at("09:50"), setup_time=45),
            make_run(102, at("09:50"), at("12:40"), setup_time=20),
            make_run(103, at("12:40"), at("14:20"), setup_time=15),
            make_run(0, at("14:20"), at("16:30")),
        ],
        job_plan=[
            plan(101, 600, 12),
            plan(102, 900, 6),
            plan(103, 750, 12),
            plan(0, 0, 0),
        ],
        line_hours=[
            snapshot(
                at(f"{9 + i:02}:00"),
                **{name: values[i] for name, values in COUNTERS.items()},
            )
            for i in range(8)
        ],
        print_log=[
            make_label(at("08:30"), 111, "9"),
            *(make_label(at(t), n) for t, n in labels.items()),
        ],
        time_log=[
            make_log_entry(
                prodid="WO2",
                description="a<b",
                hours=0.125,
                starttime=29100,
                endtime=86400,
            ),
            make_log_entry(prodid="WO1", starttime=29000, problemdetails=COMMENT),
        ],
        plants=[
            {
                "plant_id": 1,
                "page_url": "/report?site=1&view=shift",
                "contact": "A & E desk",
            }
        ],
        plant_lines=[
            {"line": line, "plant_id": 1, "report_from": MONDAY} for line in ("8", "10")
        ],
    )


@pytest.mark.parametrize("rule", ["report", "overlap"])
def test_hourly_performance(spark, shift_dir, rule):
    result = (
        hours.hourly_performance(spark, shift_dir, AS_OF, rule)
        .toArrow()
        .sort_by("hour_end")
    )
    expected = {
        "hour": [8, 9, 10, 11, 12, 13, 14, 15],
        "number_of_jobs": [1, 2, 1, 1, 2, 1, 2, 1],
        "total_running": [60] * 8,
        "sch_bottles_per_minute": [120, 115, 90, 90, 110, 150, 50, 0],
        "time_sch_setup": [15, 10, 20, 0, 20, 5, 0, 0],
        "running": [40, 47.5, 34, 60, 28, 49, 19, 0],
        "actual_rate": [80, 85, 60, 90, 60, 120, 45, 0],
    }
    assert result.select(list(expected)).to_pydict() == expected


@pytest.mark.parametrize("rule", ["report", "overlap"])
def test_shift_report_grid(spark, shift_dir, rule):
    grid = sorted_records(
        reports.shift_report(spark, shift_dir, as_of=AS_OF, rule=rule)
    )
    assert grid == [
        ("8", MONDAY, 2, row_no, *row)
        for row_no, row in enumerate(EXPECTED_GRID, start=1)
    ]


class ReportHtmlParser(HTMLParser):
    """Extract the headings, tables, links and full text from a report's HTML."""

    def __init__(self, body: str):
        super().__init__()
        self.headings = []
        self.tables = []
        self.links = []
        self.text = ""
        self._open = None
        self.feed(body)

    def handle_starttag(self, tag, attrs):
        assert tag != "script"
        if tag == "a":
            self.links.append(dict(attrs)["href"])
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("h3", "th", "td"):
            self._open = self.headings if tag == "h3" else self.tables[-1][-1]
            self._open.append("")

    def handle_endtag(self, tag):
        if tag != "a":
            self._open = None

    def handle_data(self, data):
        self.text += data
        if self._open:
            self._open[-1] += data


def test_shift_report_message(spark, shift_dir):
    outbox_df = reports.shift_report_outbox(spark, shift_dir, as_of=AS_OF)
    assert sorted_records(
        outbox_df, "shift", "subject", "lines_reported", "log_entries"
    ) == [
        (1, "Report for Shift: 2024-01-08 00:00:00", 2, 0),
        (2, "Report for Shift: 2024-01-08 08:00:00", 2, 2),
    ]

    message = ReportHtmlParser(outbox_df.filter("shift = 2").first().body)
    idle_grid, grid, log_table = message.tables
    assert message.headings == ["Line 10:", "Line 8:"]
    assert message.links == ["/report?site=1&view=shift", f"{EVENT_BASE_URL}0042"]
    assert message.text.rstrip().endswith("A & E desk")

    assert [row[1:] for row in idle_grid] == [
        ["Sum"],
        *[["0"]] * 3,
        [""],
        *[["0"]] * 7,
        [""],
    ]
    assert grid.pop(4) == [""] * 10
    assert grid.pop(0) == [
        "Hours",
        *(f"{hour}-{hour + 1}" for hour in range(8, 16)),
        "Sum",
    ]
    assert grid == [
        ["" if cell is None else str(cell) for cell in row] for row in EXPECTED_GRID
    ]
    assert log_table == [
        [
            "WO1",
            "",
            "",
            "Monday Jan  8 2024  8:03AM",
            "",
            COMMENT.replace(EVENT_BASE_URL, "Event = "),
        ],
        [
            "WO2",
            "a<b",
            "8",
            "Monday Jan  8 2024  8:05AM",
            "Monday Jan  9 2024 12:00AM",
            "",
        ],
    ]


def test_line_pages_match_report_sections(spark, messy_dir):
    expected_tables = {}
    for *key, section_no, _, cells in sorted_records(
        reports.shift_report_sections(spark, messy_dir)
    ):
        cells[-1] = re.sub(
            re.escape(EVENT_BASE_URL) + r"(?=\d{1,18}(?!\d))", "Event = ", cells[-1]
        )
        expected_tables.setdefault(tuple(key), {}).setdefault(section_no, []).append(
            cells
        )

    pages = sorted_records(
        reports.line_report_pages(spark, messy_dir),
        "line",
        "shift_date",
        "shift",
        "html",
    )
    assert len(pages) == len(expected_tables)
    for *key, html in pages:
        page = ReportHtmlParser(html)
        assert page.headings == [f"Line {key[0]}:"]
        assert page.tables == list(expected_tables[tuple(key)].values())
