import datetime as dt

from audiencelake.functions.days import cutoff, epoch_day, today_epoch_day


def test_epoch_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 59),), (dt.datetime(1970, 1, 2, 0, 0),)], "ts timestamp_ntz")
    assert [r[0] for r in df.select(epoch_day(df.ts)).collect()] == [19723, 1]


def test_today_and_cutoff():
    assert today_epoch_day(dt.datetime(2024, 2, 13, 5, tzinfo=dt.timezone.utc)) == 19766
    assert cutoff(20420, 30) == 20390
