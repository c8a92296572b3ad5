import math

from petaline.sources.csv_lines import parse_lines


def _parse(spark, lines):
    df = spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(lines)], "file_name string, line_no bigint, line string")
    return [tuple(r)[2:] for r in parse_lines(df).orderBy("line_no").collect()]


def test_edge_cases(spark):
    # Made-up upload lines with the usual damage.
    lines = [
        "5.1,3.5,1.4,0.2,Lumina-alba",
        "bad,2.0,1,1,v",
        "3.0,4.0",
        "5.0,6.0,1,2,w,extra",
        "",
        "6.8, 2.3, 4.9, 1.6, Lumina-caerulea",
        '5,3.6,1.6,0.3,"Lumina-alba"',
        "7,3,NaN,2.1,\r",
        "\r",
        "#comment line, with words",
        "sepal_length,sepal_width,petal_length,petal_width,class",
        '"1.5","2,5",3,4,"x, y"',
        "5,1,3.6,1.6,0.3,Lumina-rubra",
    ]
    got = _parse(spark, lines)
    assert got[0] == (5.1, 3.5, 1.4, 0.2, "Lumina-alba")
    assert got[1] == (None, 2.0, 1.0, 1.0, "v")
    assert got[2] == (3.0, 4.0, None, None, None)
    assert got[3] == (5.0, 6.0, 1.0, 2.0, "w")
    assert got[4] == (6.8, 2.3, 4.9, 1.6, " Lumina-caerulea")
    assert got[5] == (5.0, 3.6, 1.6, 0.3, "Lumina-alba")
    assert got[6][:2] == (7.0, 3.0) and math.isnan(got[6][2]) and got[6][4] is None
    assert got[7] == (None, None, None, None, None)
    assert got[8] == (None, None, None, None, "class")
    assert got[9] == (1.5, None, 3.0, 4.0, "x, y")
    assert got[10] == (5.0, 1.0, 3.6, 1.6, "0.3")
    assert len(got) == 11


def test_stray_quotes_and_odd_lines(spark):
    # Lines made up for the test.
    lines = [
        '5.1,3.5,1.4,0.2,Lumina "alba',
        '1,2,3,4,"a, b"',
        '""',
        "1,2,3,4,x\r\r",
        ",2,3,4,",
        "1,2,3,4," + '"' * 60001,
    ]
    table = spark.createDataFrame([("f", k, line) for k, line in enumerate(lines)], "file_name string, line_no int, line string")
    found = {r.line_no: r for r in parse_lines(table).collect()}
    assert sorted(found) == [0, 1, 3, 4, 5]
    assert (found[0].sepal_length_cm, found[0]["class"]) == (5.1, 'Lumina "alba')
    assert found[1]["class"] == "a, b"
    assert found[3]["class"] == "x\r"
    assert (found[4].sepal_length_cm, found[4].sepal_width_cm, found[4]["class"]) == (None, 2.0, None)
    assert found[5].petal_width_cm == 4.0
