SELECT player, id, club FROM round2
