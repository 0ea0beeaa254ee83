-- The 30 latest UTC dates with completed payments.
with p as (
  select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1
), d as (
  select cast(paid_at at time zone 'UTC' as date) as date, count(*) as n, sum(amount_paid) as revenue
  from p
  where status = 'completed' and paid_at is not null
  group by 1
)
select date, cast(revenue as decimal(20,2)) as total_revenue, n as total_transactions,
       (cast(sign(revenue) * ((abs(cast(revenue * 100 as hugeint)) * 20000 + n) // (2 * n)) as decimal(38,0))
        * cast(0.000001 as decimal(7,6))) :: decimal(14,6) as avg_ticket
from d
order by date desc
limit 30
