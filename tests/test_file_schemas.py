"""Per-file inferred types are checked against the contract file by file."""

from lakestrata.plans import file_schemas as FS


def test_each_file_is_judged_on_its_own_types(spark, scratch):
    root = f"{scratch}/landing"
    import os
    os.makedirs(f"{root}/json/a", exist_ok=True)
    os.makedirs(f"{root}/json/b", exist_ok=True)
    # Made-up landed lines for the test: file b carries a quoted amount and no customer id.
    with open(f"{root}/json/a/good.json", "w") as fh:
        fh.write('{"event_id":"x","timestamp":1,"amount":1.5,"customer_id":7}\n')
        fh.write('{"event_id":"y","timestamp":2,"amount":NaN,"customer_id":8}\n')
    with open(f"{root}/json/b/bad.json", "w") as fh:
        fh.write('{"event_id":"z","timestamp":3,"amount":"2.5"}\n')
    out = {r["file"].rsplit("/", 1)[-1]: r for r in FS.check_file_types(FS.json_file_types(spark, f"{root}/json")).collect()}
    assert out["good.json"]["passed"]
    assert not out["bad.json"]["passed"]
    assert out["bad.json"]["missing_columns"] == ["customer_id"]
    assert out["bad.json"]["mismatched_columns"] == ["amount:STRING"]
    os.makedirs(f"{root}/csv", exist_ok=True)
    with open(f"{root}/csv/c.csv", "w") as fh:
        fh.write('event_id,timestamp,amount,customer_id\n"e1","10","1.25",\n"e2","11","3",\\N\n')
    csv = FS.check_file_types(FS.csv_file_types(spark, f"{root}/csv", ["event_id", "timestamp", "amount",
                                                                         "customer_id"])).collect()
    # Fractional and integer amounts widen to DOUBLE; a column with only nulls fits any type.
    assert csv[0]["passed"] and csv[0]["mismatched_columns"] == [] and csv[0]["missing_columns"] == []
