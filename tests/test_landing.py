"""Landing of raw logs given as plain text files, from the command line."""

from shoplens.cli import main
from shoplens.plans.landing import PARSERS, land_raw_logs

# Made-up log lines: good, damaged and, for profiles, empty ones.
LINES = {
    "action_log": ["2026-03-02_1_s_1_2026-03-02 10:00:00_null_1_1_null_null_null_null_1", "2026-03-02_u1_s"],
    "access_log": ["1.2.3.4 - - 02/03/2026:10:00:00 +0000 GET /a 200 5", "1.2.3.4", ""],
    "ad_click_stream": ["1772409600000 North C1 7 1", "1772409600000 North C1 7 1", "x North C1 7 1"],
    "user_json": ['{"user_id":1,"username":"a","age":3}', "", '{"user_id":'],
}


def test_text_files_land_in_typed_tables(spark, scratch):
    for name, lines in LINES.items():
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/in/{name}.txt")
    assert main(["land_raw_logs", "--input", f"{scratch}/in", "--output", f"{scratch}/out"]) == 0
    report = spark.read.parquet(f"{scratch}/out/report").collect()
    assert {tuple(r) for r in report} == {("action_log", 2, 1, 1, 0), ("access_log", 3, 1, 2, 0),
                                          ("ad_click_stream", 3, 2, 1, 0), ("user_json", 3, 1, 1, 1)}
    stored = {name: parse(spark.createDataFrame([], "line string" if name != "ad_click_stream" else
                                                "partition int, offset bigint, arrival_time timestamp, value string"))
              for name, parse in PARSERS.items()}
    bad = {name: [r[-1] for r in parsed.read(f"{scratch}/out/{name}", "quarantine").collect()] for name, parsed in stored.items()}
    assert bad["action_log"] == LINES["action_log"][1:] and sorted(bad["access_log"]) == ["", "1.2.3.4"]
    assert bad["ad_click_stream"] == LINES["ad_click_stream"][2:] and bad["user_json"] == LINES["user_json"][2:]
    assert [tuple(r) for r in stored["user_json"].read(f"{scratch}/out/user_json").collect()] == [(1, "a", 3)]


def test_empty_logs_have_rows(spark, scratch):
    for name in LINES:
        schema = "line string" if name != "ad_click_stream" else "partition int, offset bigint, arrival_time timestamp, value string"
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/in/{name}.parquet")
    assert {tuple(r) for r in land_raw_logs(spark, f"{scratch}/in", f"{scratch}/out").collect()} == {(n, 0, 0, 0, 0) for n in LINES}
