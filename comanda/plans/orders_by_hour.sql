-- Non-cancelled orders created in 2024 per UTC hour.
with o as (
  select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1
)
select cast(hour(created_at at time zone 'UTC') as integer) as hour, count(*) as count
from o
where created_at between timestamptz '2024-01-01 00:00:00+00' and timestamptz '2025-01-01 00:00:00+00'
  and status <> 'cancelled'
group by 1
