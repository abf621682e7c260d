"""CSV readers: Latin-1 text, doubled quotes, empty fields, fail-fast."""

import pytest

from tidewater.sources.csv import read_csv_strict, read_incident_csv, read_passenger_csv

HEADER = "INCIDENT_NUMBER,OFFENSE_CODE,DISTRICT,REPORTING_AREA,SHOOTING,OCCURRED_ON_DATE,YEAR,MONTH,DAY_OF_WEEK,HOUR,UCR_PART,STREET,Lat,Long"


def _write(path, text, encoding):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_incident_csv_latin1_and_empty_fields(spark, tmp_path):
    # Invented incident rows with accented text and empty fields.
    rows = [
        "I1,3115,B2,,,2018-01-02 03:04:00,2018,1,Tuesday,3,Part Three,CAFÉ NIÑO ST,42.1,-71.2",
        'I2,,,"",Y,2018-01-03 00:00:00,2018,1,Wednesday,0,,"A, B ST",-1,-1',
    ]
    path = tmp_path / "incidents.csv"
    _write(path, HEADER + "\n" + "\n".join(rows) + "\n", "iso-8859-1")
    got = read_incident_csv(spark, str(path)).orderBy("INCIDENT_NUMBER").collect()
    assert got[0].STREET == "CAFÉ NIÑO ST" and got[0].REPORTING_AREA is None
    assert got[1].OFFENSE_CODE is None and got[1].STREET == "A, B ST" and got[1].Lat == -1.0
    assert str(got[0].OCCURRED_ON_DATE) == "2018-01-02 03:04:00"


def test_incident_csv_fails_on_malformed_row(spark, tmp_path):
    # Invented malformed rows: a text value in an integer column, and a
    # row with too few fields.
    bad_type = "I1,notanumber,B2,,,2018-01-02 03:04:00,2018,1,Tuesday,3,Part Three,ST,42.1,-71.2"
    for i, row in enumerate([bad_type, "I1,3115,B2"]):
        path = tmp_path / f"bad{i}.csv"
        _write(path, HEADER + "\n" + row + "\n", "iso-8859-1")
        with pytest.raises(Exception):
            read_incident_csv(spark, str(path)).collect()
        for read in (lambda d: d.count(), lambda d: d.select("Lat").collect()):  # neither reads the bad column itself
            with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
                read(read_incident_csv(spark, str(path)))


def test_passenger_csv_doubled_quotes(spark, tmp_path):
    # Invented passenger rows with a quoted comma, doubled quotes and empty fields.
    text = (
        "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\n"
        '4,1,1,"Day, Mrs. Di ""Dee""",female,80,1,2,T4,120,B1 B2,S\n'
        '5,0,2,"Elm, Miss. Eve",female,,0,0,T5,,,\n'
    )
    path = tmp_path / "train.csv"
    _write(path, text, "utf-8")
    got = read_passenger_csv(spark, str(path)).orderBy("PassengerId").collect()
    assert got[0].Name == 'Day, Mrs. Di "Dee"' and got[0].Cabin == "B1 B2"
    assert got[1].Age is None and got[1].Fare is None and got[1].Embarked is None


def test_log_files_read_whole_lines(spark, tmp_path):
    from tidewater.plans.weblog import to_events
    from tidewater.sources.logs import read_log_files

    # Invented log file named like a CSV export.
    path = tmp_path / "access.csv"
    path.write_text("IP,Time,URL,Status\n10.0.0.1,[01/Nov/2017:10:00:00,GET /a,b HTTP/1.1,200\n")
    lines = read_log_files(spark, str(tmp_path))
    assert lines.count() == 2
    assert [r.url for r in to_events(lines).collect()] == ["/a,b"]
    assert lines.first().path.endswith("access.csv")


def test_any_null_rows(spark):
    from tidewater.operators.profile import any_null_rows

    df = spark.createDataFrame([(1, None, 1.0), (2, "x", None), (3, "y", 2.0)], "id int, s string, d double")
    assert sorted(r.id for r in any_null_rows(df, ["s", "d"]).collect()) == [1, 2]


def test_strict_csv_keeps_doubled_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text('S,N\n"THE ""OLD"" ST, N",1\n')
    assert read_csv_strict(spark, str(tmp_path / "a.csv"), "S string, N int").first()["S"] == 'THE "OLD" ST, N'
