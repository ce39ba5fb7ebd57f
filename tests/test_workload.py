"""Synthetic change events, publishing and masked copies, on small rows built here."""

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from changeflow.functions.codec import decode_envelope, encode_envelope, frame
from changeflow.operators import masking
from changeflow.operators import offsets as O
from changeflow.schemas import ENVELOPE_TYPE
from changeflow.streaming.generator import generate_change_stream

AT = dt.datetime(2026, 5, 4, 12, tzinfo=dt.timezone.utc)
SOURCE = "struct<version:string,connector:string,name:string,ts_ms:bigint,snapshot:string,db:string,schema:string,table:string>"
WORKERS = "array<struct<name:string,topic:string,messages_per_second:int,key_prefix:string>>"


def test_generated_stream_sends_each_workers_rate_for_the_whole_run(spark, tmp_path):
    jobs = spark.createDataFrame(
        [(1, AT, 3, None, [("w", "t", 2, "a-"), ("w", "u", 1, None)]), (2, AT, 0, None, [("w", "t", 2, "a-")])],
        f"job_id bigint, submitted_at timestamp, duration_seconds bigint, source {SOURCE}, workers {WORKERS}",
    )
    jobs.write.parquet(f"{tmp_path}/load_jobs.parquet")
    log = spark.createDataFrame([(None, None, "t", 0, 41, AT, 0, None)], "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int, headers array<struct<key:string,value:binary>>")
    log.write.parquet(f"{tmp_path}/change_log.parquet")
    sent = generate_change_stream(spark, str(tmp_path))
    folder = sent.select(F.regexp_extract(F.input_file_name(), "^(.*)/batch=", 1)).first()[0]
    assert sorted((r.worker_index, r.seq, r.key) for r in sent.collect()) == [(0, i, f"a-{i}") for i in range(6)] + [(1, i, f"cust-{i}") for i in range(3)]
    ends = {r.topic: r.end_offset for r in O.log_end_offsets(spark.read.parquet(folder)).collect()}
    assert ends == {"t": 48, "u": 3}


def test_masked_copies_hide_personal_data_alone(spark):
    image = {"id": "7", "first_name": "Zoë", "email": "x" * 100, "notes": "", "city": "Austin"}
    event = F.from_json(F.lit(json.dumps({"op": "u", "after": image})), ENVELOPE_TYPE)
    value = frame(encode_envelope(event), 77)
    log = spark.range(3).select(F.lit("t").alias("topic"), F.col("id").alias("offset"), F.when(F.col("id") == 0, value).when(F.col("id") == 1, F.lit(b"\xff")).alias("value"))
    rows = masking.masked_log(log, "s").select("topic", "offset", "value", decode_envelope("value").alias("e")).orderBy("offset").collect()
    assert [(r.topic, r.offset) for r in rows] == [("t.masked", 0), ("t.masked", 2)] and rows[1].value is None
    got = {k: v for k, v in rows[0].e.after.asDict().items() if v is not None}
    digits = lambda text: (hashlib.sha256(("s" + text).encode()).hexdigest() * 2)[: len(text.encode())]
    assert got == {"id": "7", "city": "Austin", "first_name": digits("Zoë"), "email": digits("x" * 100)} and rows[0].e.before is None
    assert bytes(rows[0].value).startswith(b"\0\0\0\0\x4d\x02\x04")
