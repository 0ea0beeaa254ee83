-- Pairs of products in at least five orders together, with their lift.
with l as (
  select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1
), b as (
  select distinct order_id, product_id from l where status <> 'cancelled'
), n as (
  select product_id, count(*) as orders from b group by 1
), pairs as (
  select x.product_id as a, y.product_id as b, count(*) as together
  from b x join b y on x.order_id = y.order_id and x.product_id < y.product_id group by 1, 2 having count(*) >= 5
)
select a, b, together, na.orders, nb.orders,
       together::double * (select count(distinct order_id) from b) / (na.orders::double * nb.orders)
from pairs join n na on na.product_id = a join n nb on nb.product_id = b
