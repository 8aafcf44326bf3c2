"""Source settings: Kafka options, JDBC options, delimiters."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from dnstally.__main__ import live_settings, parser
from dnstally.functions.text import literal_delimiter
from dnstally.plans.streams import kafka_source
from dnstally.plans.tables import Tables
from dnstally.sources.log import kafka_options
from dnstally.sources.ranges import jdbc_range_options


def test_kafka_options_follow_the_consumer_settings():
    opts = kafka_options("b1:9092,b2:9092", "dns_raw", group_id="dnscount-750000", offset_reset="smallest")
    assert opts["subscribe"] == "dns_raw"
    assert opts["startingOffsets"] == "earliest"
    assert opts["groupIdPrefix"] == "dnscount-750000"
    assert opts["failOnDataLoss"] == "false"
    assert "enable.auto.commit" not in opts and "kafka.enable.auto.commit" not in opts
    assert kafka_options("b:9092", "t", offset_reset="largest")["startingOffsets"] == "latest"


def test_the_live_command_starts_kafka_at_the_saved_offsets(spark, tmp_path):
    # Made-up commits: the newest of partition 0 counts, partition 1 has none, partition 2 is of another group.
    rows = [("g", "t", 0, 5, 1), ("g", "t", 0, 9, 2), ("other", "t", 2, 7, 3), ("g", "u", 1, 8, 4)]
    commits = spark.createDataFrame(rows, "group_id string, topic string, partition int, offset bigint, s bigint")
    commits.select("group_id", "topic", "partition", "offset", F.timestamp_seconds("s").alias("commit_ts"), F.lit("").alias("metadata")).write.parquet(f"{tmp_path}/offset_commits.parquet")
    words = ["live", str(tmp_path), "/job", "--kafka", "b:9092", "--topic", "t", "--group", "g", "--batch-limit", "100"]
    settings, stream = live_settings(parser().parse_args([*words, "--delimiter", ",", "--min-fields", "2", "--rule", ".+", "--rule", "[a-z]+"]))
    assert (settings.log.delimiter, settings.log.required_fields, settings.log.rules) == (",", 2, (".+", "[a-z]+"))
    options = kafka_source(Tables(spark, str(tmp_path), settings), "b:9092", 3, stream)
    assert json.loads(options["startingOffsets"]) == {"t": {"0": 9, "1": -2, "2": -2}}
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == ("t", "100")


def test_jdbc_options_name_the_table():
    # Made-up credentials for the test.
    opts = jdbc_range_options("db.example", "ipdb", "ip_ranges", "reader", "not-a-secret")
    assert opts["url"] == "jdbc:mysql://db.example:3306/ipdb" and opts["dbtable"] == "ip_ranges"


def test_literal_delimiters():
    assert literal_delimiter(r"\|") == "|"
    assert literal_delimiter(r"\t") == "\t"
    assert literal_delimiter(",") == ","
    assert literal_delimiter(r",\s*") is None
    assert literal_delimiter(".") is None
