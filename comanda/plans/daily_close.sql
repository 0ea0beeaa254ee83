-- Day close for every date of 2024: completed payments per UTC day, split by method.
with p as (
  select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1
), days as (
  select cast(d as date) as date from range(date '2024-01-01', date '2025-01-01', interval 1 day) t(d)
), agg as (
  select cast(paid_at at time zone 'UTC' as date) as date, sum(amount_paid) as revenue, count(*) as n,
         sum(case when method = 'cash' then amount_paid end) as cash,
         sum(case when method = 'card' then amount_paid end) as card,
         sum(case when method = 'transfer' then amount_paid end) as transfer
  from p where status = 'completed' and paid_at is not null
  group by 1
)
select days.date,
       cast(coalesce(revenue, 0) as decimal(20,2)) as total_revenue,
       coalesce(n, 0) as total_transactions,
       coalesce((cast(sign(revenue) * ((abs(cast(revenue * 100 as hugeint)) * 2 + n) // (2 * n)) as decimal(38,0))
                 * cast(0.01 as decimal(3,2))), 0) :: decimal(10,2) as avg_ticket,
       cast(coalesce(cash, 0) as decimal(20,2)) as cash_total,
       cast(coalesce(card, 0) as decimal(20,2)) as card_total,
       cast(coalesce(transfer, 0) as decimal(20,2)) as transfer_total
from days left join agg on agg.date = days.date
