-- Per active dining table: paid orders created in 2024, revenue with tax, mean whole-minute duration.
with o as (
  select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1
), agg as (
  select table_id, count(*) as n, sum(total) as revenue,
         sum(trunc((epoch_us(closed_at) - epoch_us(opened_at)) / 60000000)) as msum,
         count(closed_at - opened_at) as mn
  from o
  where status = 'paid' and table_id is not null
    and created_at between timestamptz '2024-01-01 00:00:00+00' and timestamptz '2025-01-01 00:00:00+00'
  group by table_id
)
select t.id, t.number, t.name, t.section,
       coalesce(n, 0) as total_orders,
       cast(revenue as decimal(20,2)) as total_revenue,
       case when mn > 0 then (cast(sign(msum) * ((abs(cast(msum as hugeint)) * 20000 + mn) // (2 * mn)) as decimal(38,0))
            * cast(0.0001 as decimal(5,4))) end :: decimal(14,4) as avg_duration_minutes
from dining_tables t left join agg on agg.table_id = t.id
where t.is_active
