"""Flattening saved answers: usable elements, value text, payloads and quarantine reasons."""

import json

from tests.helpers import TS, answers
from tidemark.sources import responses as resp

# Made-up answer bodies in the API's shape, with deliberately broken elements.
BODY = json.dumps([
    {"data": "02/01/2024", "valor": "4,89"},
    {"data": "3/1/2024", "valor": 5.10},
    {"data": "04/01/2024", "valor": None},
    {"data": "05/01/2024", "valor": ""},
    {"data": "08/01/2024"},
    {"data": "", "valor": "1"},
    None,
    {"DATA": "09/01/2024", "VALOR": "1"},
    {"data": "31/02/2024", "valor": "1"},
    {"valor": " 7 ", "data": "10/01/2024", "obs": "x"},
    [1, 2],
    {"data": 5, "valor": "1"},
]).replace("5.1,", "5.10,")


def test_explode_and_rejects(spark):
    df = answers(spark, [
        (1, 1, TS, BODY), (1, 1, TS, BODY),  # a repeated landing
        (2, 1, TS, "[]"), (3, 1, TS, None), (4, 1, TS, '{"erro": "x"}'),
        (5, 1, TS, '[{"data":"01/01/2024"'), (6, 1, TS, "<html>500</html>"),
    ])
    obs = {r.pos: r for r in resp.explode_observations(df).collect()}
    assert sorted(obs) == [0, 1, 2, 3, 8, 9]
    assert obs[0].valor == "4,89" and obs[1].valor == "5.1" and obs[2].valor == "null"
    assert obs[3].valor == "" and obs[9].valor == " 7 "
    bronze = {r.pos: r for r in resp.to_bronze_rows(resp.explode_observations(df)).collect()}
    assert sorted(bronze) == [0, 1, 2, 3, 9]
    assert str(bronze[1].ref_date) == "2024-01-03"
    assert json.loads(bronze[1].payload_json) == {"data": "3/1/2024", "valor": 5.1}
    assert json.loads(bronze[2].payload_json) == {"data": "04/01/2024", "valor": None}
    rejects = {(r.request_seq, r.pos): r.reason for r in resp.payload_rejects(df).collect()}
    assert rejects == {
        (1, 4): "missing_valor", (1, 5): "missing_data", (1, 6): "not_object",
        (1, 7): "missing_data", (1, 8): "bad_date", (1, 10): "not_object", (1, 11): "missing_data",
        (3, None): "no_body", (4, None): "not_array", (5, None): "bad_json", (6, None): "bad_json",
    }


def test_text_behind_an_array_makes_the_body_invalid(spark):
    # Made-up bodies, each holding a good array and more.
    good = '[{"data":"02/01/2024","valor":"1"}]'
    bodies = [good + "]", good + ",[]", good + "],[x", good + ',"end of body"', good + " x", good + ',"end of body"],[', good, f" {good}\n"]
    df = answers(spark, [(i, 1, TS, body) for i, body in enumerate(bodies)])
    assert sorted(r.request_seq for r in resp.explode_observations(df).collect()) == [6, 7]
    assert sorted((r.request_seq, r.pos, r.reason) for r in resp.payload_rejects(df).collect()) == \
        [(i, None, "bad_json") for i in range(6)]
    health = resp.response_health(df).first()
    assert (health.n_ok, health.n_failed) == (2, 6)


def test_response_health_counts_copies_once(spark):
    df = answers(spark, [(1, 1, TS, '[{"data":"02/01/2024","valor":"1"}]')] * 3
                 + [(2, 1, TS, "[]"), (3, 1, TS, None), (4, 2, TS, "[]")])
    got = {r.series_id: r for r in resp.response_health(df).collect()}
    assert (got[1].n_responses, got[1].n_ok, got[1].n_empty, got[1].n_failed) == (3, 1, 1, 1)
    assert got[1].last_ok_run_ts is not None and got[2].last_ok_run_ts is None


def test_answers_attach_to_requests_by_key(spark):
    from tidemark.sources.fetch import attach_request
    saved = spark.createDataFrame([(2, "[]"), (1, None), (9, "[]")], "request_seq long, body string")
    requests = spark.createDataFrame([(1, 11, "u1"), (2, 432, "u2")],
                                     "request_seq long, series_id long, url string")
    got = sorted((r.request_seq, r.series_id) for r in attach_request(saved, requests).collect())
    assert got == [(1, 11), (2, 432)]


def filters(df):
    """The conditions of the optimized plan."""
    return [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]


def test_filters_do_not_parse_bodies_again(spark):
    found = filters(resp.explode_observations(answers(spark, [(1, 1, TS, "[]")])))
    assert found and not any("parseJson" in line for line in found)


def test_later_date_filters_do_not_read_dates_again(spark):
    rows = resp.to_bronze_rows(resp.explode_observations(answers(spark, [(1, 1, TS, "[]")])))
    found = filters(rows.where("ref_date > DATE'2024-01-01'"))
    assert found and not any("2024-01-01" in line and "gettimestamp" in line for line in found)


def test_element_checks_run_once(spark):
    usable = resp.explode_observations(answers(spark, [(1, 1, TS, '[{"data":"01/03/2024","valor":"1"}]')]))
    plan = usable._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Filter" in line and "variant_get" in line for line in plan.splitlines())
