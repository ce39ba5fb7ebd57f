"""Codec tests: fixed byte vectors, exact round trips and framing laws."""

import random

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from changeflow.functions.codec import ENVELOPE_INDEX_LIST, decode_values, encode_rows, frame_header, split_frame

VECTORS = [
    ("22017528fbe8c792cc31", {"decoded": True, "op": "u", "ts_ms": 1704067200123}),
    (
        "12120a013731000000000088b340b80101c00107220163",
        {"decoded": True, "op": "c", "after": {"id": "7", "credit_limit": 5000.0, "marketing_opt_in": True, "risk_score": 7}},
    ),
    ("12030a0137", {"decoded": True, "after": {"id": "7"}}),
    ("1a0632014458ac02", {"decoded": True, "source": {"db": "D", "commit_scn": 300}}),
    ("120cc001ffffffffffffffffff01", {"decoded": True, "after": {"risk_score": -1}}),
    ("1200", {"decoded": True, "after": {}}),
    ("2201757801", {"decoded": True, "op": "u"}),
    ("", {"decoded": True}),
    ("220575", {"decoded": False}),
    ("00000000010204220175", {"decoded": True, "op": "u"}),
]


def test_byte_vectors():
    for hexstr, expected in VECTORS:
        assert decode_values([bytes.fromhex(hexstr)]) == [expected], hexstr


def test_null_value_is_not_decoded():
    assert decode_values([None]) == [None]


def test_empty_image_is_encoded_and_zero_values_are_not():
    env = {"after": {"id": "7", "risk_score": 0, "marketing_opt_in": False}, "op": "", "ts_ms": 0}
    assert encode_rows([env]) == [bytes.fromhex("12030a0137")]
    assert encode_rows([{"after": {}}]) == [bytes.fromhex("1200")]


def test_log_values_round_trip_exactly(sf001):
    values = [v for v in pq.read_table(f"{sf001}/change_log.parquet", columns=["value"]).column("value").to_pylist() if v]
    decoded = decode_values(values)
    checked = 0
    for raw, row in zip(values, decoded):
        if not row["decoded"]:
            continue
        framed, _, _, start = split_frame(raw)
        body = raw[start:] if framed else raw
        env = {k: v for k, v in row.items() if k != "decoded"}
        again = encode_rows([env])[0]
        assert decode_values([again]) == [row]
        if again == body:
            checked += 1
    # Producers write canonical encodings, so nearly every payload re-encodes byte for byte.
    assert checked > 0.9 * len(values)


@given(st.integers(min_value=0, max_value=2**32 - 1), st.binary(max_size=40))
def test_unframe_inverts_frame(schema_id, payload):
    framed = b"\x00" + schema_id.to_bytes(4, "big") + ENVELOPE_INDEX_LIST + payload
    is_framed, sid, indexes, start = split_frame(framed)
    assert is_framed and sid == schema_id and indexes == [2] and framed[start:] == payload


def test_short_frame_has_no_header():
    assert split_frame(b"\x00\x00\x01") == (True, None, None, None)
    assert split_frame(b"\x0a\x00") == (False, None, None, 0)


def test_frame_headers_read_by_spark_match_a_plain_reader(spark):
    """Made-up headers: short, cut off, with long lists, long varints and numbers out of range."""
    rnd = random.Random(4)
    varint = lambda: bytes(rnd.choice([0x80, 0x81, 0xFF]) for _ in range(rnd.choice([0, 0, 0, 1, 2, 4, 5, 9, 10]))) + bytes([rnd.choice([0, 1, 2, 3, 15, 16])])
    values = [b"", b"\x00", b"\x00\x00\x00\x00\x01", b"\x0aplain", None, b"\x00\x00\x00\x00\x01\x00rest", b"\x00\xff\xff\xff\xff\x02\x04"]
    values += [b"\x00\x00\x00\x01\x02" + bytes([2 * n]) + b"".join(varint() for _ in range(rnd.randint(max(0, n - 1), n + 1))) for n in range(40) for _ in range(8)]
    values += [b"\x00" + rnd.randbytes(rnd.randint(4, 30)) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(values)), "id int, value binary").select("id", frame_header("value").alias("h"))
    assert "Python" not in df._jdf.queryExecution().toString()
    got = {r.id: None if r.h is None else tuple(r.h) for r in df.collect()}
    assert got == {i: None if v is None else split_frame(v) for i, v in enumerate(values)}
