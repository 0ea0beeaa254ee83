-- Per date and type of orders that are not cancelled: orders, units and revenue of their lines, money and tips of their payments.
with current_orders as (select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1),
current_lines as (select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1),
current_payments as (select * from pos_payments qualify row_number() over (partition by id order by updated_at desc) = 1),
sold as (select order_id, sum(quantity) as units, sum(subtotal) as line_revenue from current_lines where status <> 'cancelled' group by order_id),
paid as (select order_id, sum(amount_paid) as tendered, sum(tip_amount) as tips from current_payments where status = 'completed' group by order_id)
select cast(created_at as date) as date, type, count(*) as orders, cast(coalesce(sum(units), 0) as bigint) as units,
  cast(coalesce(sum(line_revenue), 0) as decimal(20,2)) as line_revenue, cast(coalesce(sum(tendered), 0) as decimal(20,2)) as tendered,
  cast(coalesce(sum(tips), 0) as decimal(20,2)) as tips
from current_orders o left join sold s on s.order_id = o.id left join paid p on p.order_id = o.id
where o.status <> 'cancelled' group by 1, 2
