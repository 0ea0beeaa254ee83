-- Each dining table's status after the table status requests: the last accepted request by seq wins.
with r as (
  select s.seq, s.ts, s.target_id, s.status from status_requests s
  join dining_tables t on t.id = s.target_id
  where s.target = 'table' and s.status in ('available', 'occupied', 'reserved', 'cleaning')
), last as (
  select * from r qualify row_number() over (partition by target_id order by seq desc) = 1
)
select t.id, coalesce(last.status, t.status) as status, coalesce(last.ts, t.updated_at) as updated_at
from dining_tables t left join last on last.target_id = t.id
