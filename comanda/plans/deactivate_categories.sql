-- Categories after soft-delete requests: inactive and stamped by the last request naming them.
with last as (
  select target_id, max_by(ts, seq) as ts from patch_requests
  where target = 'category' and kind = 'deactivate' group by target_id
)
select c.id, case when last.ts is not null then false else c.is_active end as is_active,
       coalesce(last.ts, c.updated_at) as updated_at
from menu_categories c left join last on last.target_id = c.id
