-- Orders whose status disagrees with their completed payments, and payments whose order is missing.
with o as (
  select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1
), p as (
  select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1
), c as (
  select order_id, count(*) filter (where status = 'completed') as completed_payments,
         count(*) filter (where status = 'refunded') as refunded_payments
  from p group by order_id
), per_order as (
  select o.id as order_id, o.status as order_status,
         coalesce(c.completed_payments, 0) as completed_payments, coalesce(c.refunded_payments, 0) as refunded_payments
  from o left join c on c.order_id = o.id
)
select *, 'paid_without_payment' as issue from per_order
  where order_status is not distinct from 'paid' and completed_payments = 0
union all
select *, 'payment_on_unpaid_order' from per_order
  where order_status is distinct from 'paid' and completed_payments > 0
union all
select *, 'multiple_payments' from per_order where completed_payments > 1
union all
select c.order_id, null, c.completed_payments, c.refunded_payments, 'payment_without_order'
from c where c.order_id is not null and not exists (select 1 from o where o.id = c.order_id)
