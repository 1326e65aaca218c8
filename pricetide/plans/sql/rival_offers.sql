-- Each offer once for each distinct competitor of its price lists.
-- uses: keyed_offers, list_keys
select *
from keyed_offers
join (
    select distinct seller, idrival
    from list_keys
    join price_lists using (kodpost)
    where idrival is not null
) using (seller)
