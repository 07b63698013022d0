"""Tests for reading and writing CSV files in a landing zone."""

from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, count_distinct, length, when

from recallyard.sources.landing import LandingZone, delivery_date, delivery_name
from recallyard.sources.specs import FeedSpec
from tests.support import day, make_df, settings, values

FEED = FeedSpec("notes", ("a", "b"))

edge_case_text = st.none() | st.text(
    st.sampled_from('a ,"\\\n\r\t#\0é😀\ufeff\u2028'), max_size=5
)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, str(tmp_path), FEED)


def write_raw_file(directory, name, content):
    path = Path(directory, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())


@hypothesis_settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(st.tuples(edge_case_text, edge_case_text), min_size=40, max_size=80)
)
@example(
    rows=[
        ("a", "b"),
        (None, None),
        ("", ""),
        ("x" * 200_000, " "),
        ("\r", "\r\n"),
        ("\0", '"\0'),
    ]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, rows):
    landing = LandingZone(spark, str(tmp_path_factory.mktemp("landing")), FEED)
    input_df = make_df(spark, FEED.ddl, rows)
    landing.write(input_df, "batch")
    assert values(landing.read(), "a", "b") == values(input_df)


def test_reads_external_files_with_lf_or_crlf_line_endings(landing, tmp_path):
    write_raw_file(tmp_path, "2024/01/02/unix.csv", 'A,B\n"two\nlines","say ""hi"""\n')
    write_raw_file(tmp_path, "by hand/ü+1%.csv", '\ufeffA,B\r\n"",\r\n x ,y\r\n')
    assert values(landing.read()) == [
        ("", None, "by hand/ü+1%.csv"),
        (" x ", "y", "by hand/ü+1%.csv"),
        ("two\nlines", 'say "hi"', "2024/01/02/unix.csv"),
    ]


def test_write_named_preserves_delivery_names_and_prevents_path_traversal(
    spark, tmp_path
):
    landing = LandingZone(spark, str(tmp_path / "inner"), FEED)
    names = [
        "in/2024/plain.csv",
        "../outside.csv",
        "/root.csv",
        "_hidden",
        "a//b",
        "",
        "x:y [1]*",
    ]
    df = make_df(spark, "a string, b string", [(name, "x") for name in names])
    landing.write_named(df, col("a"))

    result_df = landing.read().select(
        "a", delivery_name(col("landed_file")).alias("name")
    )
    assert values(result_df) == sorted(zip(names, names))
    assert (
        tmp_path / "inner/in/2024/plain.csv"
    ).read_text() == "a,b\nin/2024/plain.csv,x\n"
    assert [path.name for path in tmp_path.iterdir()] == ["inner"]


def test_large_delivery_is_split_into_multiple_files(spark, landing):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS a", "'x' AS b"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        landing.write_named(df, when(length("a") > 0, "big_20240102.csv"))
    by_delivery = landing.read().groupBy(
        delivery_name(col("landed_file")).alias("name")
    )
    counts_df = by_delivery.agg(count("*"), count_distinct("landed_file") > 1)
    assert values(counts_df) == [("big_20240102.csv", 20_000, True)]


def test_batch_is_not_visible_until_delivered(spark, landing):
    df = make_df(spark, FEED.ddl, [("0", "x"), ("2", "y"), ("2", "z")])
    batches = landing.write_in_turns(df, col("a"), turns=3)
    assert [landing.read().count() for _ in batches] == [1, 1, 3]


def test_write_does_not_overwrite_existing_delivery(spark, landing):
    landing.write(make_df(spark, FEED.ddl, [("first", None)]), "batch")
    with pytest.raises(FileExistsError):
        landing.write(make_df(spark, FEED.ddl, [("second", None)]), "batch")
    assert values(landing.read(), "a") == [("first",)]


def test_date_filter_prunes_files_before_reading(landing, tmp_path):
    write_raw_file(tmp_path, "20190101/new_20200102.csv", "a,b\n1,2\n")
    # These files are deliberately not valid gzip, so the read fails unless they are pruned.
    write_raw_file(tmp_path, "20300101/old_20200101.csv.gz", "broken")
    write_raw_file(tmp_path, "20300101/undated.csv.gz", "broken")
    file_date = delivery_date(delivery_name(col("landed_file")))
    assert values(landing.read().filter(file_date > day("2020-01-01")), "a") == [("1",)]


def test_read_except_skips_processed_files(spark, landing, tmp_path):
    names = ["done.csv", "new one.csv", "sub/new[2]*{x}%41.csv"]
    for name in names:
        write_raw_file(tmp_path, name, "a,b\n1,2\n")

    def list_pending_files(processed_files):
        processed_df = make_df(
            spark, "landed_file string", [(name,) for name in processed_files]
        )
        return [
            name for (name,) in values(landing.read_except(processed_df), "landed_file")
        ]

    assert list_pending_files(names[:1]) == names[1:]
    assert list_pending_files(names) == []
