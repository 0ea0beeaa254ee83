-- Orders created in 2024 per stored status value.
with o as (
  select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1
)
select status, count(*) as count
from o
where created_at between timestamptz '2024-01-01 00:00:00+00' and timestamptz '2025-01-01 00:00:00+00'
group by status
