-- The ten best-selling (product id, name as sold) pairs of 2024 by units.
with l as (
  select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1
)
select product_id, product_name, cast(sum(quantity) as bigint) as total_sold,
       cast(sum(subtotal) as decimal(20,2)) as total_revenue, count(*) as order_count
from l
where created_at between timestamptz '2024-01-01 00:00:00+00' and timestamptz '2025-01-01 00:00:00+00'
  and status <> 'cancelled'
group by product_id, product_name
order by total_sold desc, product_id, product_name
limit 10
