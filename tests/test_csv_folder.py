"""Reading folders of CSV files through a stored schema. The file contents are made up for the tests."""

import math
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from petaline.sources.csv_folder import read_csv_folder
from petaline.sources.datasets import write_schema
from petaline.sources.tables import RAW_SCHEMA

FILES = {
    "a.csv": b"5.1,3.5, 1.4 ,0.2,Lumina-alba\r\n\r\n \xc2\xa0\t\nsepal,width,petal,width,class\n#comment\n5.1,3.5\n",
    "b/c.csv": b'"5,1",n/a,NaN,1e3, Lumina nana ,extra,7\n1,"2",3,4,"x, y"\n1,2,3,4,"open\n1,2,3,4,\n1,2,3,4,last without newline',
}
EXPECTED = [
    (5.1, 3.5, 1.4, 0.2, "Lumina-alba"),
    (None, None, None, None, "class"),
    (None, None, None, None, None),
    (5.1, 3.5, None, None, None),
    (None, None, "NaN", None, " Lumina nana "),
    (1.0, 2.0, 3.0, 4.0, "x, y"),
    (1.0, 2.0, 3.0, 4.0, '"open'),
    (1.0, 2.0, 3.0, 4.0, None),
    (1.0, 2.0, 3.0, 4.0, "last without newline"),
]


def _folder(scratch):
    for name, content in FILES.items():
        path = os.path.join(scratch, "files", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(content)
    return os.path.join(scratch, "files")


def test_every_line_gives_a_typed_row(spark, scratch):
    write_schema(spark, RAW_SCHEMA, f"{scratch}/schema")
    found = read_csv_folder(spark, _folder(scratch), f"{scratch}/schema")
    assert found.schema == RAW_SCHEMA
    rows = [tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in found.collect()]
    assert sorted(rows, key=str) == sorted(EXPECTED, key=str)


def test_files_are_read_in_parts(spark, scratch):
    os.makedirs(f"{scratch}/files")
    with open(f"{scratch}/files/large.csv", "w") as f:
        f.writelines(f'{k},2,3,4,"label {k}"\r\n' for k in range(5000))
    write_schema(spark, RAW_SCHEMA, f"{scratch}/schema")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10000)
    try:
        found = read_csv_folder(spark, f"{scratch}/files", f"{scratch}/schema")
        assert found.rdd.getNumPartitions() > 5
        whole = found.where((F.concat(F.lit("label "), F.col("sepal_length_cm").cast("int")) == F.col("class")) & (F.col("petal_width_cm") == 4))
        assert found.count() == whole.count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_the_schema_file_sets_names_and_types(spark, scratch):
    schema = T.StructType().add("length", T.IntegerType()).add("on", T.DateType()).add("note", T.StringType())
    write_schema(spark, schema, f"{scratch}/schema")
    os.makedirs(f"{scratch}/files")
    with open(f"{scratch}/files/x.csv", "w") as f:
        f.write("7, 2024-02-03 ,ok\n7.5,soon,\n")
    found = read_csv_folder(spark, f"{scratch}/files", f"{scratch}/schema")
    assert found.schema == schema
    assert [(r.length, str(r.on), r.note) for r in found.orderBy(F.desc("length")).collect()] == [(7, "2024-02-03", "ok"), (None, "None", None)]
