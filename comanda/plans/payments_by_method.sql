-- Completed payments in 2024 per stored method: count and money tendered.
with p as (
  select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1
)
select method, count(*) as count, cast(sum(amount_paid) as decimal(20,2)) as total
from p
where status = 'completed'
  and paid_at between timestamptz '2024-01-01 00:00:00+00' and timestamptz '2025-01-01 00:00:00+00'
group by method
