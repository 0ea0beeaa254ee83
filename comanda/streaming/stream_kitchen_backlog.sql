-- Current pending and preparing lines per product, after the whole export has streamed in.
with l as (
  select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1
)
select product_id,
       count(*) filter (where status = 'pending') as pending_lines,
       count(*) filter (where status = 'preparing') as preparing_lines,
       cast(sum(quantity) as bigint) as units
from l where status in ('pending', 'preparing') group by product_id
