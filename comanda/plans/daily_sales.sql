-- Completed sales per UTC date since 2024-12-01 00:00 (30 days before 2024-12-31), no upper bound.
with p as (
  select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1
), d as (
  select cast(paid_at at time zone 'UTC' as date) as sale_date, count(*) as n, sum(amount_paid) as revenue
  from p
  where status = 'completed' and paid_at >= timestamptz '2024-12-01 00:00:00+00'
  group by 1
)
select sale_date, n as transactions, cast(revenue as decimal(20,2)) as revenue,
       (cast(sign(revenue) * ((abs(cast(revenue * 100 as hugeint)) * 20000 + n) // (2 * n)) as decimal(38,0))
        * cast(0.000001 as decimal(7,6))) :: decimal(14,6) as avg_ticket
from d
