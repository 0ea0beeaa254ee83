-- Count, money tendered, tips and half-up mean ticket of completed payments in 2024.
with p as (
  select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1
), s as (
  select count(*) as n, sum(amount_paid) as revenue, sum(tip_amount) as tips
  from p
  where status = 'completed'
    and paid_at between timestamptz '2024-01-01 00:00:00+00' and timestamptz '2025-01-01 00:00:00+00'
)
select n as total_transactions,
       cast(revenue as decimal(20,2)) as total_revenue,
       cast(tips as decimal(20,2)) as total_tips,
       case when n > 0 then cast(sign(revenue) * ((abs(cast(revenue * 100 as hugeint)) * 20000 + n) // (2 * n)) as decimal(38,0))
            * cast(0.000001 as decimal(7,6)) end :: decimal(14,6) as avg_ticket
from s
