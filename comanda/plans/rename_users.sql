-- Staff names after rename requests: the last non-empty name of at most 100 characters wins.
with r as (
  select target_id, seq, ts, changes['name'] as name from patch_requests
  where target = 'user' and kind = 'rename'
), last as (
  select target_id, max_by(name, seq) as name, max_by(ts, seq) as ts from r
  where name is not null and name <> '' and length(name) <= 100 group by target_id
)
select s.id, coalesce(last.name, s.name) as name, coalesce(last.ts, s.updated_at) as updated_at
from staff_members s left join last on last.target_id = s.id
