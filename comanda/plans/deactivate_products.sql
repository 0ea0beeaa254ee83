-- Products after soft-delete requests: inactive, availability unchanged, stamped by the last request.
with last as (
  select target_id, max_by(ts, seq) as ts from patch_requests
  where target = 'product' and kind = 'deactivate' group by target_id
)
select p.id, case when last.ts is not null then false else p.is_active end as is_active, p.is_available,
       coalesce(last.ts, p.updated_at) as updated_at
from menu_products p left join last on last.target_id = p.id
