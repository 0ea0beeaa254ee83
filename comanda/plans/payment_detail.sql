-- Every current payment with its whole current order and each current line of that order.
with p as (
  select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1
), o as (
  select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1
), l as (
  select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1
)
select p.*,
       o.order_number, o.table_id as order_table_id, o.customer_name as order_customer_name,
       o.customer_count as order_customer_count, o.type as order_type, o.status as order_status,
       o.notes as order_notes, o.subtotal as order_subtotal, o.tax_amount as order_tax_amount,
       o.discount_amount as order_discount_amount, o.total as order_total, o.opened_at as order_opened_at,
       o.closed_at as order_closed_at, o.created_at as order_created_at, o.updated_at as order_updated_at,
       l.id as item_id, l.product_id as item_product_id, l.product_name as item_product_name,
       l.unit_price as item_unit_price, l.quantity as item_quantity, l.subtotal as item_subtotal,
       l.notes as item_notes, l.status as item_status, l.discount_amount as item_discount_amount,
       l.created_at as item_created_at, l.updated_at as item_updated_at
from p
left join o on o.id = p.order_id
left join l on l.order_id = o.id
