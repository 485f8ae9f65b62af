SELECT region, period, split FROM panel WHERE service = 30
