SELECT player, id FROM final_links
