SELECT * FROM unique_games
