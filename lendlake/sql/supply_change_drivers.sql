-- Change of each market's USD supply since its previous row, split by what caused it.
with valued as (
    select v.blockchain, v.vtoken_address, v.day, v.usd_supply, s.vtoken_supply as v, i.exchange_rate as r, i.price as p
    from market_valuation v
    join daily_market_info i using (blockchain, vtoken_address, day)
    join market_supply s on s.blockchain = v.blockchain and s.vtoken_address = v.vtoken_address
        and s.day <= v.day and (s.next_update_day is null or v.day < s.next_update_day)
), paired as (
    select *, lag(day) over w as previous_day, lag(usd_supply) over w as usd0, lag(v) over w as v0, lag(r) over w as r0, lag(p) over w as p0
    from valued window w as (partition by blockchain, vtoken_address order by day)
)
select blockchain, vtoken_address, day, previous_day, usd_supply - usd0 as change_usd, (v - v0) * r * p as deposits_usd,
    v0 * (r - r0) * p as interest_usd, v0 * r0 * (p - p0) as price_usd
from paired where previous_day is not null
