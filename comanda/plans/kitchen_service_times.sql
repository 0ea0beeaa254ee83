-- Median and 90th percentile of the minutes until a line was served, from the ranks of all lines.
with l as (
  select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1
), o as (
  select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1
), served as (
  select l.id, any_value(l.product_id) as product_id, any_value(l.order_id) as order_id, any_value(l.created_at) as created_at,
         min(c.changed_at) as served_at
  from l join line_status_changes c on c.line_id = l.id and c.status = 'served' and c.changed_at >= l.created_at group by l.id
), m as (
  select s.product_id, t.section, cast(s.created_at at time zone 'UTC' as date) as d,
         (epoch_us(s.served_at) - epoch_us(s.created_at)) // 60000000 as minutes
  from served s left join o on o.id = s.order_id left join dining_tables t on t.id = o.table_id
), r as (
  select *, row_number() over (partition by product_id, section, d order by minutes) as r,
         count(*) over (partition by product_id, section, d) as n from m
)
select product_id, section, d, count(*), min(minutes) filter (r * 2 >= n), min(minutes) filter (r * 10 >= n * 9)
from r group by 1, 2, 3
