-- Outcome of each kitchen status request and the line's status right after it.
with l as (
  select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1
)
select r.seq,
       case when l.id is null then 'not_found'
            when r.status is null or r.status not in ('pending', 'preparing', 'ready', 'served', 'cancelled') then 'invalid_value'
            else 'accepted' end as outcome,
       r.item_id,
       case when l.id is not null and r.status in ('pending', 'preparing', 'ready', 'served', 'cancelled') then r.status end as status_after
from line_requests r left join l on l.id = r.item_id
where r.kind = 'set_status'
