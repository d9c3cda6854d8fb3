"""Responses landed from files, at once and as they arrive. The files are written for the tests, broken ones included."""

import datetime as dt
import json
import os
from decimal import Decimal

from ledgerline.plans import response_files
from tests.compare import assert_same_rows


def body(*groups):
    return json.dumps({"ResultsByTime": [{"Groups": [{"Keys": keys, "Metrics": {"UnblendedCost": {"Amount": amount, "Unit": "USD"}}} for keys, amount in groups]}]})


def save(root, day, name, text):
    os.makedirs(f"{root}/export_date={day}", exist_ok=True)
    with open(f"{root}/export_date={day}/{name}.json", "w", encoding="utf-8") as file:
        file.write(text)


GOOD = body((["EC2", "01", "CostCenter$eng-data"], "1.5"), (["S3", "01", "CostCenter$"], "-0.25"))
MORE = body((["EC2", "02", "CostCenter$é"], "2")) + "\n"
BEFORE = [("2025-05-01", "a", GOOD), ("2025-05-02", "a", GOOD), ("2025-05-03", "a", "{}")]
LATE = [("2025-05-01", "b", MORE), ("2025-05-02", "b", GOOD[:-9]), ("2025-05-04", "a", MORE)]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_arriving_files_end_as_one_batch(spark, work_dir):
    saved, stream, batch = (f"{work_dir}/{name}" for name in ("saved", "stream", "batch"))

    def arrive():
        response_files.land_arriving_files(spark, saved, stream, f"{work_dir}/ckpt", files_per_batch=2)
        return {r["export_date"].day: (r["files"], r["status"], r["rows"], r["cost"]) for r in response_files.folder_report(spark, stream).collect()}

    for file in BEFORE:
        save(saved, *file)
    loaded = (1, "loaded", 2, Decimal("1.25"))
    assert arrive() == {1: loaded, 2: loaded, 3: (1, "empty", 0, 0)}
    for file in LATE:
        save(saved, *file)
    # The file that is cut short takes back what its day had landed.
    end = {1: (2, "loaded", 3, Decimal("3.25")), 2: (2, "rejected", 0, 0), 3: (1, "empty", 0, 0), 4: (1, "loaded", 1, 2)}
    assert arrive() == end
    assert arrive() == end
    response_files.land_folders(spark, saved, batch)
    assert_same_rows(rows(response_files.folder_report(spark, batch)), rows(response_files.folder_report(spark, stream)))
    assert_same_rows(rows(response_files.landed(spark, batch)), rows(response_files.landed(spark, stream)))
    first = response_files.landed(spark, batch).where("service_name = 'EC2' AND linked_account_id = '01'").first()
    assert (first["export_date"], first["cost_center_tag"], first["line_item_resource_id"]) == (dt.date(2025, 5, 1), "eng-data", "01/EC2")
