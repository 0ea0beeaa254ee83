-- Most paid orders open at once per section and date, by looking at every opening time.
with o as (
  select t.section, p.opened_at, p.closed_at
  from (select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1) p
  left join dining_tables t on t.id = p.table_id
  where p.status = 'paid' and p.closed_at > p.opened_at
), at_opening as (
  select x.section, x.opened_at, count(*) as n
  from (select distinct section, opened_at from o) x
  join o y on x.section is not distinct from y.section and y.opened_at <= x.opened_at and y.closed_at > x.opened_at
  group by 1, 2
)
select section, cast(opened_at at time zone 'UTC' as date) as d, n, opened_at
from at_opening qualify row_number() over (partition by section, d order by n desc, opened_at) = 1
