-- Units and line revenue per UTC month and current category, all history.
with l as (
  select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1
)
select cast(date_trunc('month', l.created_at at time zone 'UTC') as date) as month,
       c.id as category_id, c.name as category_name,
       cast(sum(l.quantity) as bigint) as total_sold, cast(sum(l.subtotal) as decimal(20,2)) as total_revenue
from l join menu_products p on p.id = l.product_id join menu_categories c on c.id = p.category_id
where l.status <> 'cancelled'
group by 1, 2, 3
