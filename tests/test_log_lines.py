"""Log fields keep their meaning however a line writes them."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimlens.functions import is_json_object
from claimlens.operators.staging import stage_logs
from claimlens.streaming.jobs import valid_arrivals


def test_unclear_lines_keep_their_meaning(spark):
    # Lines made up for this test: (line, valid, app_id, response_code).
    cases = [('{"app_id": "true"}', True, "true", None), ('{"app_id": true}', True, None, None),
             ('{"app_id": 1.50}', True, "1.5", None), ('{"app_id": "1.50"}', True, "1.50", None),
             ('{"response_code": 200.0}', True, None, 200), ('{"response_code": "200.0"}', True, None, None),
             ('{"app_id": "a\\u0041"}', True, "aA", None), ('{"app_id": [1]}', True, None, None),
             ('{"app_id": "a", "app_id": "b"}', False, None, None), ('{"x": 1, "x": 1}', False, None, None),
             ('{"app_id": "a"} {"app_id": "b"}', False, None, None), ("{'app_id': 'a'}", False, None, None),
             (' {"app_id": "a"} ', True, "a", None), ('{"app_id": NaN}', False, None, None)]
    lines = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, value string")
    rows = stage_logs(lines, keep=("i", "value")).withColumn("valid", is_json_object(F.col("value"))).orderBy("i").collect()
    assert [(r.value, r.valid, r.app_id, r.response_code) for r in rows] == cases


def test_all_fields_are_found_in_one_pass(spark):
    lines = spark.createDataFrame([('{"app_id": "A"}',)], "value string")
    plan = stage_logs(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_variant_get(log_json") == 1


def test_arriving_lines_are_parsed_once(spark):
    # Lines made up for this test; the second is broken and the third came without a number.
    lines = spark.createDataFrame([("f", 1, '{"app_id": "A"}'), ("f", 2, '{"app_id": '), ("f", None, '{"app_id": "C"}')],
                                  "file_name string, line_no bigint, value string").selectExpr("*", "cast(null AS timestamp_ntz) AS received_at")
    found = valid_arrivals(lines)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") == 1
    assert sorted(r.app_id for r in found.collect()) == ["A", "C"]
