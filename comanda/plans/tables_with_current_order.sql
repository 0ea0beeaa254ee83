-- Each active table with its newest live order (latest created_at, then larger id), or nulls.
with o as (
  select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1
), live as (
  select * from o
  where status in ('open', 'in_progress', 'ready', 'delivered') and table_id is not null
  qualify row_number() over (partition by table_id order by created_at desc, id desc) = 1
)
select t.*, l.id as order_id, l.order_number, l.customer_name as order_customer_name,
       l.customer_count as order_customer_count, l.type as order_type, l.status as order_status,
       l.notes as order_notes, l.subtotal as order_subtotal, l.tax_amount as order_tax_amount,
       l.discount_amount as order_discount_amount, l.total as order_total, l.opened_at as order_opened_at,
       l.closed_at as order_closed_at, l.created_at as order_created_at, l.updated_at as order_updated_at
from dining_tables t left join live l on l.table_id = t.id
where t.is_active
