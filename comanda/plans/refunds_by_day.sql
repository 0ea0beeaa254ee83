-- Refunded payments per UTC date of the original payment.
with p as (
  select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1
)
select cast(paid_at at time zone 'UTC' as date) as refund_date, count(*) as refunds,
       cast(sum(amount_paid) as decimal(20,2)) as refunded_amount,
       cast(sum(tip_amount) as decimal(20,2)) as refunded_tips
from p
where status = 'refunded' and paid_at is not null
group by 1
