-- Every current payment with a summary of its current order.
with p as (
  select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1
), o as (
  select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1
)
select p.*,
       case when o.id is null then null else
         {'id': o.id, 'order_number': o.order_number, 'table_id': o.table_id,
          'customer_name': o.customer_name, 'total': o.total} end as "order"
from p left join o on o.id = p.order_id
