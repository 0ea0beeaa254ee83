-- Days of stock left per active tracked product at the mean daily units of the last 28 days of sales.
with l as (
  select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1
), daily as (
  select product_id, cast(created_at at time zone 'UTC' as date) as d, sum(quantity) as units
  from l where status <> 'cancelled' group by 1, 2
), last as (
  select max(d) as as_of from daily
), rate as (
  select product_id, sum(units) / 28.0 as daily_units
  from daily, last where d between last.as_of - 27 and last.as_of group by product_id
)
select p.id as product_id, p.name, p.stock, p.min_stock, coalesce(rate.daily_units, 0.0) as daily_units,
       case when coalesce(rate.daily_units, 0) > 0 then greatest(p.stock, 0) / rate.daily_units end as days_of_cover
from menu_products p left join rate on rate.product_id = p.id
where p.is_active and p.stock is not null
