-- uses: commission_factors
SELECT load_year, processkey,
    max(if(commissionpercent = 100, error('a commission of 100 percent'), comfact)) AS comfact,
    max(COLUMNS(['commtype', 'commissionpercent']))
FROM commission_factors
GROUP BY load_year, processkey
