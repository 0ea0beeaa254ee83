-- Units and line revenue in 2024 per current menu category of each line's product.
with lines as (
  select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1
)
select c.id as category_id, c.name as category_name, c.color,
       cast(sum(l.quantity) as bigint) as total_sold,
       cast(sum(l.subtotal) as decimal(20,2)) as total_revenue
from lines l
join menu_products p on p.id = l.product_id
join menu_categories c on c.id = p.category_id
where l.created_at between timestamptz '2024-01-01 00:00:00+00' and timestamptz '2025-01-01 00:00:00+00'
  and l.status <> 'cancelled'
group by c.id, c.name, c.color
