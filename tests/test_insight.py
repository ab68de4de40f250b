"""Reports for decisions, against SQL written row by row and against their own laws."""

import pytest

from starlayer.plans import insight
from tests.conftest import assert_same_rows, duck, rows_of

DAY = """case when regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') then try_strptime({0}, '%Y-%m-%d')::date
     when regexp_full_match({0}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') then try_strptime({0}, '%d.%m.%Y')::date end"""
CURRENT = f"""latest as (select * from etlwypo qualify row_number() over (partition by idwypo order by file_time desc, file_name desc) = 1),
rental as (select idwypo, idklient, dataz is null as open, {DAY.format("dataw")} as d1, {DAY.format("dataz")} as d2,
  case when regexp_full_match(kwota, '-?[0-9]+[.,][0-9]{{2}}') then replace(kwota, ',', '.')::decimal(18,2) else 0 end as amount from latest)"""
PAIRS = "item as (select distinct idwypo, idnosnik from etlwypo_nos where idnosnik is not null)"

SEGMENTS = f"""with {CURRENT}, c as (select idklient, max(d1) as last, count(*) as n, sum(amount) as amount from rental
  where idklient is not null and d1 is not null group by 1), k as (select *, (select max(last) from c) - last as days from c)
select idklient, days, n, amount, 1 + 5 * (select count(*) from k o where o.days > k.days) // (select count(*) from k),
  1 + 5 * (select count(*) from k o where o.n < k.n) // (select count(*) from k),
  1 + 5 * (select count(*) from k o where o.amount < k.amount) // (select count(*) from k) from k"""

PEAKS = f"""with {CURRENT}, {PAIRS}, last as (select max(d1) as d from rental),
loan as (select idfilm, d1, case when open then (select d from last) else d2 end as d2
  from item join rental using (idwypo) join etlnosniki using (idnosnik) where idfilm in (select idfilm from etlfilmy)),
good as (select * from loan where d1 is not null and d2 >= d1),
day as (select idfilm, d, count(*) as n from (select idfilm, unnest(generate_series(d1, d2, interval 1 day))::date as d from good) group by 1, 2)
select idfilm, (select count(*) from etlnosniki o where o.idfilm = day.idfilm), n, d from day
qualify row_number() over (partition by idfilm order by n desc, d) = 1"""

VERSIONS = """with d as (select distinct * from etlwypo), s as (select *, row(idklient, dataw, dataz, ile_nosnikow, kwota) as now,
  lag(row(idklient, dataw, dataz, ile_nosnikow, kwota)) over w as old, row_number() over w as r from d window w as (partition by idwypo order by file_time, file_name))
select idwypo, row_number() over v, idklient, dataw, dataz, ile_nosnikow, kwota, file_time, lead(file_time) over v
from s where r = 1 or now is distinct from old window v as (partition by idwypo order by file_time, file_name)"""


@pytest.mark.parametrize("report, sql", [(insight.client_rfm_segments, SEGMENTS), (insight.film_peak_demand, PEAKS)])
@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, report, sql):
    folder = request.getfixturevalue(folder)
    assert_same_rows(rows_of(report(spark, folder)), duck(sql, folder))


def test_versions(spark, odd_dir):
    found = insight.rentals_version_history(spark, odd_dir)
    assert_same_rows(rows_of(found.drop("changed")), duck(VERSIONS, odd_dir))
    assert found.where("(version = 1) != (changed = '')").count() == 0


def test_revenue_is_shared_out_to_the_cent(spark, odd_dir):
    rows = rows_of(insight.revenue_by_film(spark, odd_dir))
    total, items = duck(
        f"with {CURRENT}, {PAIRS} select (select sum(amount) from rental), (select count(*) from item where idwypo in (select idwypo from rental))", odd_dir
    )[0]
    assert sum(r[2] for r in rows) == total
    assert sum(r[1] for r in rows) == items
    assert len({r[0] for r in rows}) == len(rows)


def test_left_over_cents_go_to_the_first_carriers(spark, tmp_path):
    tables = {
        "etlwypo": ("idwypo long, kwota string, file_name string, file_time timestamp_ntz", [(1, "-0,05", "a", None), (2, "1.00", "a", None)]),
        "etlwypo_nos": ("idwypo long, idnosnik long", [(1, 12), (1, 11), (1, 13), (1, 13)]),
        "etlnosniki": ("idnosnik long, idfilm long", [(11, 1), (12, 2), (13, 3)]),
        "etlfilmy": ("idfilm long", [(1,), (2,), (2,)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r[0]: (r[1], float(r[2])) for r in insight.revenue_by_film(spark, str(tmp_path)).collect()}
    assert found == {1: (1, -0.02), 2: (1, -0.02), None: (1, 0.99)}
