"""Erasing users from every table."""

import os

from audiencelake.operators.erasure import erasure_list, lines_without_users, without_users
from audiencelake.plans.erasure import CLEANERS, ERASE_USERS_SQL, erase_users
from audiencelake.sources.tables import read_table
from oracle import assert_same


def test_counts_equal_reference_sql_and_a_second_run_removes_nothing(spark, sf0001, scratch):
    out = os.path.join(scratch, "cleaned")
    assert_same(erase_users(spark, sf0001, out_path=out), sf0001, ERASE_USERS_SQL)
    users = read_table(spark, sf0001, "lifetime_profiles").where("lastSeen < 20340")
    for name, clean in CLEANERS.items():
        kept = read_table(spark, out, name)
        assert kept.schema == read_table(spark, sf0001, name).schema
        assert clean(kept, erasure_list(users)).count() == kept.count()


def test_odd_tables(spark, odd):
    assert_same(erase_users(spark, odd), odd, ERASE_USERS_SQL)


def test_misspelt_ids_and_broken_lines(spark):
    # Made-up ids and deliberately broken lines.
    erased = erasure_list(spark.createDataFrame([("dmpAB ",), (None,), ("  ",)], "dmpId string"))
    table = spark.createDataFrame([("DMPab", 1), ("\tdmpab\n", 2), (None, 3), (" ", 4), ("dmpABC", 5), ("dmpABC", 5)], "dmpId string, erased int")
    assert sorted(r[1] for r in without_users(table.withColumnRenamed("erased", "n"), erased).collect()) == [3, 4, 5, 5]
    lines = ['{"dmpId":"dmpAB","c', 'x" DmpAb "y"z', '{"dmpId":dmpAB}', 'dmpAB"', '"dmpAB', "", None, '""', '{"dmpId":"dmpABC"}', '{"dmpId":"dmpABC"}']
    kept = lines_without_users(spark.createDataFrame([(x,) for x in lines], "line string"), erased)
    assert sorted(map(str, (r[0] for r in kept.collect()))) == sorted(map(str, lines[2:]))
