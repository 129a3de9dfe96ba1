SELECT player, id, club, round, scoped FROM cascade
