-- Live orders created at least 6 hours before 2025-01-01 00:00 UTC, with age in whole minutes.
with o as (
  select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1
)
select o.id, o.order_number, o.table_id, t.number as table_number, o.status, o.created_at,
       cast(trunc((epoch_us(timestamptz '2025-01-01 00:00:00+00') - epoch_us(o.created_at)) / 60000000) as bigint) as age_minutes
from o left join dining_tables t on t.id = o.table_id
where o.status in ('open', 'in_progress', 'ready', 'delivered')
  and o.created_at <= timestamptz '2024-12-31 18:00:00+00'
