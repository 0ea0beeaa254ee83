-- Paid orders per opening hour and mean seat occupancy per active table and date.
with o as (
  select *, cast(created_at at time zone 'UTC' as date) as d
  from (select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1) where status = 'paid'
), h as (
  select cast(opens_at at time zone 'UTC' as date) as d, sum((epoch_us(closes_at) - epoch_us(opens_at)) / 3.6e9) as hours
  from opening_hours where closes_at > opens_at group by 1
)
select t.id, o.d, count(*), any_value(h.hours), count(*) / any_value(h.hours),
       avg(case when t.capacity >= 1 then o.customer_count / t.capacity end)
from o join dining_tables t on t.id = o.table_id and t.is_active left join h on h.d = o.d group by 1, 2
