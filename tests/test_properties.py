"""Properties over generated messages, checked against plain Python.

The generated values are made up for the test: random JSON objects, some
cut short, wrapped in arrays or padded with white space.
"""

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidepool.operators import cdc, dau, logs

from .frames import records

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=6)
SCALARS = st.one_of(st.none(), st.booleans(), st.integers(-10**15, 10**15), TEXT,
                    st.floats(allow_nan=False, allow_infinity=False))
NESTED = st.recursive(SCALARS, lambda c: st.lists(c, max_size=3)
                      | st.dictionaries(TEXT, c, max_size=3), max_leaves=6)
LOG_OBJECTS = st.dictionaries(st.sampled_from(["start", "Start", "common", "ts", "page"]),
                              NESTED, max_size=4)


def _variants(objects):
    return st.one_of(
        objects.map(json.dumps),
        objects.map(lambda o: " \n" + json.dumps(o, ensure_ascii=False) + "\r\n"),
        objects.map(lambda o: json.dumps(o)[:-1]),
        objects.map(lambda o: json.dumps([o])),
        st.sampled_from(["", " ", "{", "null", "[]", "{}"]),
    )


def _object(text):
    try:
        obj = json.loads(text.strip(" \t\n\r"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


@SETTINGS
@given(st.lists(_variants(LOG_OBJECTS), min_size=1, max_size=25))
def test_split_and_rejects_add_up_to_the_input(spark, values):
    recs = records(spark, values)
    accepted = {r.offset: r.topic for r in logs.split_logs(recs).collect()}
    rejected = {r.offset for r in logs.log_rejects(recs).collect()}
    assert not set(accepted) & rejected
    assert set(accepted) | rejected == set(range(len(values)))
    for i, v in enumerate(values):
        obj = _object(v)
        if obj is None:
            assert i in rejected, v
        else:
            want = logs.START_TOPIC if obj.get("start") is not None else logs.EVENT_TOPIC
            assert accepted.get(i) == want, v


ROWS = st.dictionaries(st.sampled_from(["id", "n", "x"]), SCALARS, max_size=3)
ENVELOPES = st.fixed_dictionaries(
    {"data": st.one_of(st.none(), st.lists(st.one_of(ROWS, st.none()), max_size=4),
                       st.lists(ROWS, max_size=4))},
    optional={"table": st.one_of(TEXT, st.integers(0, 9)), "type": st.sampled_from(
        ["INSERT", "UPDATE", "DELETE"]), "isDdl": st.booleans()})


def _canal_rows(text):
    env = _object(text)
    if env is None or not isinstance(env.get("table"), str) or env.get("isDdl") is True:
        return None
    data = env.get("data")
    if not isinstance(data, list) or not all(isinstance(e, dict) for e in data):
        return None
    return data


@SETTINGS
@given(st.lists(_variants(ENVELOPES), min_size=1, max_size=20))
def test_canal_rows_match_the_accepted_arrays(spark, values):
    routed = cdc.canal_routed(records(spark, values, topic="db_canal")).collect()
    rejected = {r.offset for r in cdc.rejects(cdc.parse_canal(
        records(spark, values, topic="db_canal"))).collect()}
    by_offset = {}
    for r in routed:
        by_offset.setdefault(r.offset, []).append(r)
    for i, v in enumerate(values):
        rows = _canal_rows(v)
        if rows is None:
            assert i in rejected and i not in by_offset, v
            continue
        assert i not in rejected, v
        got = sorted(by_offset.get(i, []), key=lambda r: r.pos)
        assert [r.pos for r in got] == list(range(len(rows))), v
        table = _object(v)["table"]
        for r, row in zip(got, rows):
            ident = row.get("id")
            assert r.topic == "ODS_CANAL_" + table.upper()
            if ident is None:
                assert r.key == f"{table}_null"
            elif isinstance(ident, str):
                assert r.key == f"{table}_{ident}"
            want = {k: x for k, x in row.items() if x is not None}
            assert json.loads(r.value) == want, (v, r.value)


TS_VALUES = st.one_of(st.integers(-10**17, 10**17), st.integers().map(str), st.floats(
    allow_nan=False, allow_infinity=False), st.sampled_from(["123\n", " 1", "+5", "", "1e3"]),
    st.none(), st.booleans())
COMMONS = st.one_of(
    st.fixed_dictionaries({}, optional={"mid": st.one_of(TEXT, st.none(), st.integers(0, 9)),
                                        "uid": st.one_of(TEXT, st.none())}),
    SCALARS)
DAU_LOGS = st.fixed_dictionaries({}, optional={
    "start": st.one_of(st.none(), st.just({}), st.just(""), st.booleans()),
    "common": COMMONS, "ts": TS_VALUES})


def _dau_reason(text):
    obj = _object(text)
    if obj is None:
        return "not_json"
    if obj.get("start") is None:
        return None
    common = obj.get("common")
    if not isinstance(common, dict):
        return "no_common"
    if common.get("mid") is None:
        return "no_mid"
    ts = obj.get("ts")
    if isinstance(ts, str) and re.fullmatch(r"-?[0-9]+", ts):
        ts = int(ts)
    if isinstance(ts, bool) or not isinstance(ts, int) or not abs(ts) < 8 * 10**15:
        return "bad_ts"
    return None


@SETTINGS
@given(st.lists(_variants(DAU_LOGS), min_size=1, max_size=25))
def test_daily_active_rejects_name_the_first_failing_check(spark, values):
    parsed = dau.parse_start_logs(records(spark, values))
    got = {r.offset: r.reject_reason for r in parsed.collect()}
    for i, v in enumerate(values):
        assert got[i] == _dau_reason(v), v


MAXWELL = st.fixed_dictionaries({}, optional={
    "type": st.one_of(st.sampled_from(["insert", "update", "delete", "bootstrap-start",
                                       "bootstrap-insert", "bootstrap-complete", "Insert"]),
                      st.none(), st.integers(0, 3)),
    "table": st.one_of(TEXT, st.none()),
    "data": st.one_of(ROWS, st.none(), st.lists(ROWS, max_size=2), SCALARS)})


def _maxwell_outcome(text):
    """``"skip"`` for bootstrap markers, ``None`` for a reject, else the row."""
    msg = _object(text)
    if msg is None:
        return None
    if msg.get("type") in ("bootstrap-start", "bootstrap-complete"):
        return "skip"
    if not isinstance(msg.get("type"), str) or not isinstance(msg.get("table"), str):
        return None
    return msg["data"] if isinstance(msg.get("data"), dict) else None


@SETTINGS
@given(st.lists(_variants(MAXWELL), min_size=1, max_size=20))
def test_maxwell_rows_match_the_accepted_messages(spark, values):
    recs = records(spark, values, topic="db_maxwell")
    routed = {r.offset: r for r in cdc.maxwell_routed(recs).collect()}
    rejected = {r.offset for r in cdc.rejects(cdc.parse_maxwell(recs)).collect()}
    for i, v in enumerate(values):
        outcome = _maxwell_outcome(v)
        if outcome == "skip":
            assert i not in routed and i not in rejected, v
        elif outcome is None:
            assert i in rejected and i not in routed, v
        else:
            r = routed[i]
            msg = _object(v)
            assert i not in rejected
            assert r.topic == "ODS_MAXWELL_" + msg["table"].upper() and r.type == msg["type"]
            ident = outcome.get("id")
            if ident is None:
                assert r.key == msg["table"] + "_null"
            elif isinstance(ident, str):
                assert r.key == f"{msg['table']}_{ident}"
            assert json.loads(r.value) == {k: x for k, x in outcome.items() if x is not None}
