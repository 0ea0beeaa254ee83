-- Per product: lines, cancelled lines and units, and the share cancelled.
with l as (
  select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1
)
select product_id, count(*) as lines,
       count(*) filter (where status = 'cancelled') as cancelled_lines,
       cast(coalesce(sum(quantity) filter (where status = 'cancelled'), 0) as bigint) as cancelled_units,
       cast(count(*) filter (where status = 'cancelled') as double) / count(*) as cancel_rate
from l group by product_id
