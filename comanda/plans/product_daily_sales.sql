-- Units, line revenue and line count per product and UTC day.
with l as (
  select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1
)
select product_id, cast(created_at at time zone 'UTC' as date) as sale_date,
       cast(sum(quantity) as bigint) as units, cast(sum(subtotal) as decimal(20,2)) as revenue, count(*) as lines
from l where status <> 'cancelled'
group by 1, 2
